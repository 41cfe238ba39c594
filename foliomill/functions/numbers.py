"""Column expressions for numeric cleaning, rounding and ratios. All rounding is half-to-even."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return F.when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return F.when(value > 0, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_to_whole(value: Column | str) -> Column:
    """Round to a whole number. Adding 0 turns the -0.0 of a small negative value into 0.0."""
    return F.rint(value) + 0.0


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places by scaling in doubles, to match displayed units and prices."""
    return finite_or_null(round_to_whole(value * 100)) / 100


def round_score(score: Column) -> Column:
    """Round a model score to ten decimal places to mask noise from summation order across tasks."""
    return round_to_whole(score * 1e10) / 1e10


def lot_value() -> Column:
    """Return a holdings row's market value for use in totals: whole dollars, or 0 if null."""
    return zero_if_null(round_to_whole("market_value"))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is 0."""
    return F.try_divide(new, old) - 1


def jaccard(intersection: str, size_a: str, size_b: str) -> Column:
    """Compute Jaccard similarity from the columns holding the intersection size and set sizes."""
    return F.col(intersection) / (F.col(size_a) + F.col(size_b) - F.col(intersection))


def jaccard_at_least(
    threshold: Fraction, intersection: str, size_a: str, size_b: str
) -> Column:
    """Check whether ``jaccard`` is at least the threshold, using exact integer arithmetic."""
    union = F.col(size_a) + F.col(size_b) - F.col(intersection)
    return F.col(intersection) * threshold.denominator >= union * threshold.numerator


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return zero_if_null(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )

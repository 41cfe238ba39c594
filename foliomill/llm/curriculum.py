"""Curriculum scheduling: mix sources using weights that change during training.

Training runs from time 0 to 1. A source's weight is linearly interpolated between evenly spaced
knots. The integral of the weight determines the source's share of the mix, and the integral up to
a given time determines how many of its words are consumed by then. A source's documents are
concatenated in shuffled order, once per epoch, and each is scheduled by its midpoint word offset.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.distributed.ordered import (
    with_row_number,
    with_running_aggregates,
    running_sum,
)
from foliomill.storage.workspace import materialize

# The integral of the weight from time 0 to each knot, by the trapezoid rule.
_INTEGRALS_SQL = """
    aggregate(sequence(1, size(weights) - 1), array(0D), (so_far, knot) -> array_append(
        so_far, so_far[knot - 1] + (weights[knot - 1] + weights[knot]) / 2 / (size(weights) - 1)))
"""


class Curriculum(NamedTuple):
    """A training data schedule. A ``document`` is a struct of doc_id, source and size.

    ``documents``: each ``document`` with its number of ``rows`` in the input.
    ``sources``: each ``source`` with its ``source_size`` and its ``target``, in words.
    ``visits``: ``document``, ``epoch`` and ``position`` (0 to 1), stored sorted by position.
    """

    documents: DataFrame
    sources: DataFrame
    visits: DataFrame

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per visit, range-sorted by position; same columns."""
        rows = docs.select(_document_struct(), F.struct("*").alias("row"))
        scheduled = skew_join(rows, self.visits, "document")
        return scheduled.orderBy("position", "document").select("row.*")

    def usage(self) -> DataFrame:
        """Return the words consumed (``taken``) and the ``first_position`` for each input row."""
        visit_stats = self.visits.groupBy("document").agg(
            F.sum("document.size").alias("taken"),
            F.min("position").alias("first_position"),
        )
        doc_usage = self.documents.join(visit_stats, "document", "left").fillna(
            0, ["taken"]
        )
        rows = doc_usage.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
        sources = self.sources.select(
            _null_safe_source_key("source"), "source_size", "target"
        )
        return skew_join(
            rows.select("*", _null_safe_source_key("document.source")),
            sources,
            "origin",
        ).select(
            "document.doc_id",
            "document.size",
            "source_size",
            "target",
            "taken",
            "first_position",
        )


def round_robin_schedules(
    *schedules: Sequence[float],
) -> Callable[[DataFrame], DataFrame]:
    """Return a function assigning schedules round-robin by source code point order, nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_row_number(flagged, [], ["unnamed", "source"], "rank")
        schedule_array = F.array(
            *(F.lit(list(map(float, weights))) for weights in schedules)
        )
        schedule_idx = (F.col("rank") % len(schedules)).cast("int")
        return ranked.select(
            "source", F.get(schedule_array, schedule_idx).alias("weights")
        )

    return assign_schedules


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame | Callable[[DataFrame], DataFrame],
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Curriculum:
    """Plan a mix of ``budget`` times the total word count, with up to ``max_epochs`` per document.

    ``schedules`` has one row per ``source`` with its ``weights`` at the knots, or is a function
    that builds this from the distinct sources. Null and negative weights count as 0, and sources
    with no weight are excluded. A small source's shortfall is redistributed to the others by
    weight. Documents are never split, so a source misses its target by at most half a document.

    Words are split on ASCII whitespace. Null texts and texts without words are never scheduled.
    A null source is treated as a regular source. Rows with the same id, source and size (null-safe)
    are all counted and scheduled together. Other columns are ignored, and empty input produces an
    empty plan.
    """
    doc_counts = materialize(
        docs.groupBy(_document_struct()).agg(F.count("*").alias("rows"))
    )
    hashed = doc_counts.select(
        "document",
        _null_safe_source_key("document.source"),
        F.xxhash64("document", F.lit(seed)).alias("draw"),
        (F.col("rows") * F.col("document.size")).alias("words"),
    )
    # A global running sum is range-partitioned evenly, which avoids skew from large sources.
    order_by = ["origin", "draw", "document"]
    doc_offsets = materialize(
        with_running_aggregates(hashed, [], order_by, {"before": running_sum("words")})
    )
    source_ranges = doc_offsets.groupBy("origin").agg(
        F.sum("words").alias("source_size"), F.min("before").alias("source_start")
    )
    source_ranges = materialize(source_ranges)
    if not isinstance(schedules, DataFrame):
        schedules = schedules(source_ranges.select("origin.source"))
    sources = _with_targets(
        materialize(_with_integrals(source_ranges, schedules)), budget, max_epochs
    )

    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    candidates = skew_join(
        doc_offsets.where("words > 0"), sources, "origin"
    ).withColumn("epoch", epochs)
    midpoint = F.expr("epoch * source_size + before - source_start + words / 2")
    visits = candidates.where(midpoint < F.col("target")).select(
        "document",
        "epoch",
        _invert_weight_integral(midpoint / F.col("target") * F.col("weight")).alias(
            "position"
        ),
    )
    return Curriculum(
        doc_counts,
        sources.select("origin.source", "source_size", "target"),
        materialize(visits.orderBy("position", "document")),
    )


def _document_struct() -> Column:
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.struct("doc_id", "source", n_words.cast("long").alias("size")).alias(
        "document"
    )


def _null_safe_source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("source")).alias("origin")


def _with_integrals(source_ranges: DataFrame, schedules: DataFrame) -> DataFrame:
    source_weights = schedules.select(
        _null_safe_source_key("source"), F.col("weights").cast("array<double>")
    )
    constant = F.array_repeat(F.get("weights", 0), 2)
    knots = F.when(F.size("weights") > 1, F.col("weights")).otherwise(constant)
    return (
        source_ranges.join(source_weights, "origin", "left")
        .withColumn(
            "weights", F.transform(knots, lambda weight: F.greatest(weight, F.lit(0.0)))
        )
        .withColumn("integrals", F.expr(_INTEGRALS_SQL))
        .withColumn("weight", F.element_at("integrals", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling the budget by weight, up to its capacity."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * scale)
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(capacity, weight * scale))
        scale = next_scale


def _invert_weight_integral(integral: Column) -> Column:
    """Return the time at which a source's cumulative weight reaches a value below its total."""
    n_segments = F.size("weights") - 1
    knot = (
        F.least(F.size(F.filter("integrals", lambda x: x < integral)), n_segments) - 1
    )
    remainder = (integral - F.get("integrals", knot)) * n_segments
    start = F.get("weights", knot)
    end = F.get("weights", knot + 1)
    # Solve start * x + (end - start) * x^2 / 2 = remainder, in a form that allows end = start.
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * remainder, F.lit(0.0)))
    return (knot + 2 * remainder / (start + root)) / n_segments

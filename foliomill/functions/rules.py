"""Business rules for the advice service: horizons, Hold or Sell, and equal allocation of funds."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.numbers import finite_or_null, zero_if_null


class Horizon(NamedTuple):
    """An investment period that a request may choose. A day count of None means all days."""

    months: int
    days: int
    price_column: str
    history_days: int | None
    forecast_days: int | None


# Each horizon's predicted price column, and the number of history and forecast days in its chart.
HORIZONS = (
    Horizon(1, 30, "day_30", 25, 31),
    Horizon(3, 90, "day_90", 50, 91),
    Horizon(6, 180, "day_180", None, None),
)
HORIZON_MONTHS = [horizon.months for horizon in HORIZONS]
HORIZON_PRICES = [horizon.price_column for horizon in HORIZONS]
TRADING_DAYS_PER_MONTH = HORIZONS[0].history_days

# Aggressive, moderate and conservative. Client profiles and ticker classes share these codes.
RISK_CLASSES = [1, 2, 3]

# Sentiment ranks, and the default label for tickers without sentiment data.
POSITIVE_RANK = 1
NEUTRAL_RANK = 2
NEGATIVE_RANK = 3
NEUTRAL_LABEL = "Neutral"


def is_valid_request() -> Column:
    """Check whether a request has a valid ``amount`` and ``horizon_months``. Never null."""
    valid = (F.col("amount") >= 0) & F.col("horizon_months").isin(HORIZON_MONTHS)
    return valid.eqNullSafe(True)


def is_buy() -> Column:
    """Check whether a candidate's ``buy_flag`` is exactly 'Buy'."""
    return F.col("buy_flag") == "Buy"


def valid_risk_or_null(risk_column: str) -> Column:
    """Return the column's risk code if it is in ``RISK_CLASSES``, otherwise null."""
    return F.when(F.col(risk_column).isin(RISK_CLASSES), F.col(risk_column))


def horizon_price() -> Column:
    """Return the predicted price for the row's ``horizon_months``."""
    months = F.col("horizon_months")
    return F.coalesce(
        *(F.when(months == h.months, F.col(h.price_column)) for h in HORIZONS)
    )


def label_or_neutral(label: Column | str) -> Column:
    """Return the sentiment label, defaulting to neutral if null."""
    return F.coalesce(label, F.lit(NEUTRAL_LABEL))


def rank_or_neutral(rank: Column | str) -> Column:
    """Return the sentiment rank, defaulting to neutral if null."""
    return F.coalesce(rank, F.lit(NEUTRAL_RANK))


def hold_or_sell(trend: Column, rank: Column) -> Column:
    """Return the advice for a holding: 'Sell', 'Hold', or null if no rule applies.

    Negative sentiment always gives 'Sell', even in an uptrend. A ticker in a downtrend is held
    only if its sentiment is positive.
    """
    is_falling = trend == "Down"
    sell = (rank == NEGATIVE_RANK) | (is_falling & (rank == NEUTRAL_RANK))
    hold = (trend == "Up") | (is_falling & (rank == POSITIVE_RANK))
    return F.when(sell, "Sell").when(hold, "Hold")


def equal_share(amount: Column, n_buys: Column) -> Column:
    """Split a whole-dollar amount evenly across buys, rounded to cents; 0 if there are no buys.

    Uses decimal division because doubles cannot reliably detect rounding ties.
    """
    quotient = F.try_divide(
        amount.try_cast("decimal(22,0)"), n_buys.cast("decimal(15,0)")
    )
    return zero_if_null(F.bround(quotient, 2))


def units_bought(allocation: Column) -> Column:
    """Return the unrounded units an allocation buys at ``day_0``; null for a null or zero price."""
    return F.try_divide(allocation, "day_0")


def value_at_horizon(allocation: Column) -> Column:
    """Return an allocation's predicted value at the horizon, based on unrounded units."""
    return finite_or_null(units_bought(allocation) * horizon_price())

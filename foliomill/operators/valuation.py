"""Portfolio valuation using live quotes, historical closes and historical return scenarios."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import Keys, skew_join, drop_null_keys
from foliomill.distributed.vectors import (
    dense_vector,
    join_and_sum_blocks,
    sparse_vector,
    total,
)
from foliomill.functions.numbers import finite_or_null, sum_where
from foliomill.operators.exposure import POSITION_KEY, compute_position_values
from foliomill.operators.prices import (
    Calendar,
    forward_fill_prices,
    build_price_series,
    build_return_vectors,
)
from foliomill.storage.workspace import materialize

# The tail for 95% value at risk is the worst 5% of days, or one in twenty.
DAYS_PER_TAIL_DAY = 20


def revalued(
    holdings: DataFrame, market_prices: DataFrame, on: Keys = "ticker"
) -> DataFrame:
    """Revalue holdings at market prices and set ``priced_at`` to the quote timestamp.

    Lots with no units or no market price are left unchanged.
    """
    can_reprice = F.isnotnull("units") & F.isnotnull("market_price")
    updates = {
        "unit_price": F.col("market_price"),
        "market_value": finite_or_null(F.col("units") * F.col("market_price")),
        "priced_at": F.col("quote_ts"),
    }
    lots = skew_join(holdings, market_prices, on, "left")
    return lots.withColumns(
        {
            name: F.when(can_reprice, expr).otherwise(F.col(name))
            for name, expr in updates.items()
        }
    ).select(*holdings.columns)


def with_last_prices(holdings: DataFrame, previous_holdings: DataFrame) -> DataFrame:
    """Carry forward each lot's market price from ``previous_holdings``, if it was revalued."""
    last_prices = previous_holdings.where(F.isnotnull("priced_at")).selectExpr(
        "seq", "ticker", "unit_price AS market_price", "priced_at AS quote_ts"
    )
    return revalued(holdings, last_prices.distinct(), ["seq", "ticker"])


def aggregate_live_positions(holdings: DataFrame) -> DataFrame:
    """Aggregate lots by client, ticker and ``has_units`` as input for ``compute_live_aum``."""
    return (
        drop_null_keys(holdings, "client_id")
        .groupBy(*POSITION_KEY, F.isnotnull("units").alias("has_units"))
        .agg(
            F.count("*").alias("lots"),
            F.sum("units").alias("units"),
            F.sum("market_value").alias("stored_value"),
        )
    )


def compute_live_aum(positions: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Compute AUM per client at market prices. Lots that cannot be priced use their stored value."""
    is_live = F.col("has_units") & F.isnotnull("market_price")
    market_value = F.col("units") * F.col("market_price")
    return (
        skew_join(positions, market_prices, "ticker", "left")
        .groupBy("client_id")
        .agg(
            sum_where(is_live, "lots").alias("live_lots"),
            sum_where(~is_live, "lots").alias("stale_lots"),
            (
                sum_where(is_live, market_value) + sum_where(~is_live, "stored_value")
            ).alias("live_aum"),
        )
    )


def compute_value_history(
    holdings: DataFrame, prices: DataFrame, days: int
) -> DataFrame:
    """Value each client's current lots on each of the latest ``days`` trading days.

    Each position is joined to its ticker's price vector, which avoids one joined row per day.
    """
    calendar = Calendar(prices)
    first_day = calendar.first_of_latest(days)
    vector_length = len(calendar) - first_day
    closes = forward_fill_prices(build_price_series(prices), calendar, first_day)
    closes = closes.withColumn("offset", F.col("day_no") - first_day)
    price_vectors = materialize(
        closes.groupBy("ticker")
        .agg(sparse_vector("offset", "price").alias("vector"))
        .withColumn("vector", dense_vector("vector", vector_length))
        .withColumn(
            "is_priced",
            F.transform("vector", lambda price: price.isNotNull().cast("int")),
        )
    )
    positions = (
        drop_null_keys(holdings, [*POSITION_KEY, "units"])
        .groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("lots"), F.sum("units").alias("units"))
    )
    block_sums = join_and_sum_blocks(
        positions,
        price_vectors,
        "ticker",
        "client_id",
        vector_length,
        priced_lots=("lots", "is_priced"),
        values=("units", "vector"),
    )
    daily = block_sums.select("*", F.posexplode("priced_lots").alias("offset", "lots"))
    return daily.where("lots > 0").select(
        "client_id",
        calendar.date_of(F.col("start") + F.col("offset") + first_day).alias(
            "price_date"
        ),
        F.col("lots").alias("priced_lots"),
        F.get("values", F.col("offset")).alias("portfolio_value"),
    )


def compute_value_at_risk(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute one-day 95% VaR and expected shortfall per client by historical simulation."""
    return_vectors, num_days = build_return_vectors(prices)
    tail_days = math.ceil(num_days / DAYS_PER_TAIL_DAY)
    # Append a constant 1 to the returns so that the last weighted sum is the client's exposure.
    factors = materialize(
        return_vectors.select("ticker", F.array_append("returns", 1.0).alias("factors"))
    )
    positions = compute_position_values(holdings)
    block_sums = join_and_sum_blocks(
        positions,
        factors,
        "ticker",
        "client_id",
        num_days + 1,
        sums=("value", "factors"),
    )

    def take_worst_gains(gains: Column) -> Column:
        return F.slice(F.sort_array(gains), 1, tail_days).alias("worst_gains")

    # A client's overall worst days are a subset of the per-block worst days, so collect only those.
    remaining_days = num_days - F.col("start")
    block_tails = block_sums.select(
        "client_id",
        F.get("sums", remaining_days).alias("exposure"),
        take_worst_gains(F.slice("sums", 1, remaining_days)),
    )
    client_tails = (
        block_tails.repartition("client_id")
        .groupBy("client_id")
        .agg(
            F.max("exposure").alias("exposure"),
            take_worst_gains(F.flatten(F.collect_list("worst_gains"))),
        )
    )
    return client_tails.select(
        "client_id",
        "exposure",
        (0.0 - F.array_max("worst_gains")).alias("var_95"),
        (0.0 - F.try_divide(total("worst_gains"), F.lit(tail_days))).alias(
            "shortfall_95"
        ),
    )

"""Firm-wide and per-client exposure by ticker and risk class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import (
    first_per_key,
    skew_join,
    top_n_per_key,
    drop_null_keys,
)
from foliomill.distributed.ordered import with_running_aggregates, running_sum
from foliomill.functions.numbers import lot_value, sum_where
from foliomill.functions.rules import valid_risk_or_null
from foliomill.operators.advice import get_forecast_prices_by_ticker
from foliomill.operators.portfolio import current_aum
from foliomill.operators.triage import get_first_profiles
from foliomill.storage.workspace import materialize

POSITION_KEY = ["client_id", "ticker"]
NUM_TOP_POSITIONS = 5
AUM_PERCENTILES = [25, 50, 75, 90, 99]
# The rank error of a percentile estimate is at most the client count divided by this value.
PERCENTILE_ACCURACY = 2_000
# 2 ** 12 registers give a standard error of 1.6% in at most 4 kB per sketch.
SKETCH_PRECISION = 12


def get_ticker_risk_classes(forecasts: DataFrame) -> DataFrame:
    """Return the risk class from each ticker's first forecast, dropping invalid classes."""
    first_forecasts = first_per_key(forecasts, "ticker")
    return first_forecasts.where(valid_risk_or_null("risk_class").isNotNull()).select(
        "ticker", "risk_class"
    )


def compute_position_values(holdings: DataFrame) -> DataFrame:
    """Sum lot values into one ``value`` per client and ticker."""
    return (
        drop_null_keys(holdings, POSITION_KEY)
        .groupBy(*POSITION_KEY)
        .agg(F.sum(lot_value()).alias("value"))
    )


def compute_ticker_exposure(holdings: DataFrame) -> DataFrame:
    """Compute each ticker's holder count, value, largest holder, rank and cumulative value share."""
    holder_sort_key = F.struct((0.0 - F.col("value")).alias("smallness"), "client_id")
    ticker_totals = materialize(
        compute_position_values(holdings)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("holders"),
            F.sum("value").alias("total_value"),
            F.min(holder_sort_key)["client_id"].alias("largest_holder"),
        )
    )
    # Group by total value so that tied tickers get the same rank and cumulative share.
    value_groups = ticker_totals.groupBy("total_value").agg(
        F.count("*").alias("tied"),
        F.sum("total_value").alias("level_value"),
        (0.0 - F.col("total_value")).alias("smallness"),
    )
    running_aggs = {
        "tickers_above": running_sum("tied"),
        "value_above": running_sum("level_value"),
    }
    grand_total = ticker_totals.agg(F.sum("total_value")).scalar()
    cumulative_share = F.try_divide(
        F.col("value_above") + F.col("level_value"), grand_total
    )
    value_ranks = with_running_aggregates(
        value_groups, [], ["smallness"], running_aggs
    ).select(
        "total_value",
        (F.col("tickers_above") + 1).alias("value_rank"),
        cumulative_share.alias("cumulative_share"),
    )
    ranked = skew_join(ticker_totals, value_ranks, "total_value")
    return ranked.select(*ticker_totals.columns, "value_rank", "cumulative_share")


def compute_concentration(holdings: DataFrame) -> DataFrame:
    """Compute each client's top position weights and Herfindahl index over positive positions."""
    value = F.col("value")
    positions = compute_position_values(holdings).where(value > 0)
    totals = positions.groupBy("client_id").agg(
        F.count("*").alias("ticker_count"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )
    top_position_stats = (
        top_n_per_key(
            positions, "client_id", [value.desc(), "ticker"], NUM_TOP_POSITIONS
        )
        .groupBy("client_id")
        .agg(
            F.min_by("ticker", "rank").alias("top_ticker"),
            F.max(value).alias("top_value"),
            F.sum(value).alias("leading_value"),
        )
    )
    return totals.join(top_position_stats, "client_id").selectExpr(
        "client_id",
        "ticker_count",
        "top_ticker",
        "top_value / total AS top_weight",
        f"leading_value / total AS top{NUM_TOP_POSITIONS}_weight",
        "squares / (total * total) AS herfindahl",
    )


def compute_risk_suitability(
    profiles: DataFrame, holdings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each client's gross exposure to tickers riskier than their risk profile."""
    gross_by_risk_class = (
        skew_join(holdings, get_ticker_risk_classes(forecasts), "ticker", "left")
        .groupBy("client_id", "risk_class")
        .agg(F.sum(F.abs(lot_value())).alias("gross"))
    )
    valid_profiles = get_first_profiles(profiles).where(
        valid_risk_or_null("risk_profile").isNotNull()
    )
    too_risky_value = sum_where(F.col("risk_class") < F.col("risk_profile"), "gross")
    return (
        gross_by_risk_class.join(valid_profiles, "client_id")
        .groupBy("client_id", "risk_profile")
        .agg(
            F.sum("gross").alias("gross_value"),
            too_risky_value.alias("too_risky_value"),
            sum_where(F.isnull("risk_class"), "gross").alias("unclassified_value"),
            F.try_divide(too_risky_value, F.sum("gross")).alias("too_risky_share"),
        )
    )


def compute_aum_breakdown(
    profiles: DataFrame, holdings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Aggregate AUM over a cube of client risk profile, ticker risk class and trend.

    ``totals_code`` is the grouping ID: bit values 4, 2 and 1 mark the respective dimensions as
    rolled up. Lots are pre-aggregated so the cube's 8x expansion applies to a few rows per client.
    """
    ticker_attributes = first_per_key(forecasts, "ticker").selectExpr(
        "ticker", "risk_class", "trend_180 AS trend"
    )
    client_totals = (
        skew_join(holdings, ticker_attributes, "ticker", "left")
        .groupBy("client_id", "risk_class", "trend")
        .agg(F.count("*").alias("lots"), F.sum(lot_value()).alias("value"))
    )
    dimensions = ["risk_profile", "risk_class", "trend"]
    return (
        client_totals.join(get_first_profiles(profiles), "client_id")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totals_code"),
            F.sum("lots").alias("positions"),
            F.count_distinct("client_id").alias("client_count"),
            F.sum("value").alias("total_value"),
        )
        .select("totals_code", *dimensions, "positions", "client_count", "total_value")
    )


def compute_projected_aum(holdings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Value each client's holdings at the four forecast prices, using only lots with all four."""
    complete_forecasts = get_forecast_prices_by_ticker(forecasts).dropna()
    lots = skew_join(
        drop_null_keys(holdings, "client_id"), complete_forecasts, "ticker", "left"
    )
    is_covered = F.isnotnull("units") & F.isnotnull("day_0")
    return lots.groupBy("client_id").agg(
        F.count_if(is_covered).alias("covered"),
        F.count_if(~is_covered).alias("uncovered"),
        *(
            sum_where(is_covered, F.col("units") * F.col(f"day_{days}")).alias(
                f"value_{days}"
            )
            for days in (0, 30, 90, 180)
        ),
    )


def estimate_aum_percentiles(profiles: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of client AUM per risk profile, without interpolation."""
    client_aum = current_aum(profiles, holdings).join(
        get_first_profiles(profiles), "client_id"
    )
    fractions = [pct / 100 for pct in AUM_PERCENTILES]
    percentiles = client_aum.groupBy("risk_profile").agg(
        F.count("*").alias("client_count"),
        F.lit(AUM_PERCENTILES).alias("pct"),
        F.percentile_approx("aum", fractions, PERCENTILE_ACCURACY).alias("aum"),
    )
    exploded = percentiles.select(
        "risk_profile", "client_count", F.inline(F.arrays_zip("pct", "aum"))
    )
    return exploded.select("risk_profile", "pct", "client_count", "aum")


def reach_sketches(holdings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of client IDs per ticker and ``source``."""
    holding_keys = holdings.select(*POSITION_KEY, F.lit("holdings").alias("source"))
    candidate_keys = candidates.select(
        *POSITION_KEY, F.lit("candidates").alias("source")
    )
    # Hash the ID first: sketches ignore empty strings, which are valid client IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("client_id"), SKETCH_PRECISION).alias("sketch")
    return (
        drop_null_keys(holding_keys.union(candidate_keys), POSITION_KEY)
        .groupBy("ticker", "source")
        .agg(sketch)
    )


def estimate_ticker_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per ticker by merging sketches from ``reach_sketches``."""
    source = F.col("source")
    sketch_by_metric = {
        "holders": F.when(source == "holdings", F.col("sketch")),
        "offered": F.when(source == "candidates", F.col("sketch")),
        "reach": F.col("sketch"),
    }
    return sketches.groupBy("ticker").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
            for name, sketch in sketch_by_metric.items()
        )
    )

"""Upsert delivered rows into stored tables.

Stored rows record their source file, and a merge keeps the row with the highest precedence. Merges
are therefore idempotent and order-independent, and deliveries can be applied individually or in
batches. For a given key, a corrected file takes precedence over its earlier version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import (
    first_per_key,
    max_row_per_key,
    skew_join,
    drop_null_keys,
    anti_join,
)
from foliomill.operators.advice import compute_ticker_signals
from foliomill.operators.prices import build_price_series
from foliomill.sources.feeds import CANDIDATES, FORECASTS, get_delivery_path

FORECAST_VALUE_COLUMNS = [
    field.name for field in FORECASTS.fields if field.name != "ticker"
]
CANDIDATE_COLUMNS = [field.name for field in CANDIDATES.fields]

_PRICE_KEY = ["ticker", "price_date"]
_PRECEDENCE_COLUMNS = ["file_name", "is_new", "line_no"]


def as_baseline_rows(rows: DataFrame) -> DataFrame:
    """Replace ``seq`` with null lineage columns, so that any delivered row takes precedence."""
    null_lineage = {
        "file_name": F.lit(None).cast("string"),
        "line_no": F.lit(None).cast("bigint"),
    }
    return rows.drop("seq").withColumns(null_lineage)


def with_price_month(rows: DataFrame) -> DataFrame:
    """Add ``price_month``, the partition column of the stored price history."""
    return rows.withColumn("price_month", F.trunc("price_date", "month"))


def stored_prices(prices: DataFrame) -> DataFrame:
    """Build the baseline price history, before any delivery is merged."""
    return with_price_month(as_baseline_rows(build_price_series(prices)))


def filter_valid_delivered_prices(delivered: DataFrame) -> DataFrame:
    """Keep positive prices, so that null, zero and negative values never overwrite stored ones."""
    return with_price_month(delivered.where(F.col("price") > 0))


def _union_stored_and_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    return stored.unionByName(
        delivered.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def merge_prices(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert prices by ticker and date, keeping the last line of the latest file for each key."""
    return max_row_per_key(
        _union_stored_and_delivered(stored, delivered), _PRICE_KEY, _PRECEDENCE_COLUMNS
    ).drop("is_new")


def stored_predictions(forecast_prices: DataFrame) -> DataFrame:
    """Build the baseline predictions: one row per ticker and date, preferring valid prices."""
    return as_baseline_rows(_deduplicate_predictions(forecast_prices, ["seq"]))


def merge_predictions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert like ``merge_prices``, but never overwrite a valid price with an invalid one."""
    return _deduplicate_predictions(
        _union_stored_and_delivered(stored, delivered), _PRECEDENCE_COLUMNS
    ).drop("is_new")


def _deduplicate_predictions(rows: DataFrame, order_columns: list[str]) -> DataFrame:
    flagged = rows.withColumn("is_priced", F.col("price") > 0)
    return max_row_per_key(flagged, _PRICE_KEY, ["is_priced", *order_columns]).drop(
        "is_priced"
    )


def stored_per_ticker(rows: DataFrame) -> DataFrame:
    """Build the baseline forecast or sentiment table from each ticker's first row."""
    return as_baseline_rows(first_per_key(rows, "ticker"))


def merge_per_ticker(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert whole rows, keeping each ticker's first line in the latest file that contains it."""
    rows = drop_null_keys(_union_stored_and_delivered(stored, delivered), "ticker")
    with_sort_key = rows.withColumn("earliness", F.bitwise_not("line_no"))
    deduplicated = max_row_per_key(
        with_sort_key, "ticker", ["file_name", "is_new", "earliness"]
    )
    return deduplicated.drop("is_new", "earliness")


def stored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Build the baseline forecasts, with a snapshot in ``original`` for change detection."""
    return stored_per_ticker(forecasts).withColumn(
        "original", F.struct(*FORECAST_VALUE_COLUMNS)
    )


def merge_forecasts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert forecasts with ``merge_per_ticker``, preserving the ``original`` snapshot."""
    merged = merge_per_ticker(stored.drop("original"), delivered)
    return merged.join(stored.select("ticker", "original"), "ticker", "left")


def get_forecast_merge_results(merged: DataFrame) -> DataFrame:
    """Return merged forecasts with their source file and net outcome relative to the baseline."""
    outcome = (
        F.when(F.isnull("original"), "inserted")
        .when(
            F.col("original").eqNullSafe(F.struct(*FORECAST_VALUE_COLUMNS)), "unchanged"
        )
        .otherwise("updated")
    )
    source_file = F.col("file_name").alias("source_file")
    return merged.select(
        "ticker", *FORECAST_VALUE_COLUMNS, source_file, outcome.alias("outcome")
    )


def stored_candidates(candidates: DataFrame) -> DataFrame:
    """Build the baseline candidates, dropping rows with a null ``client_id``."""
    return as_baseline_rows(drop_null_keys(candidates, "client_id"))


def merge_candidate_lists(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Replace each client's rows with those of the latest delivery containing the client, if any."""
    retained = anti_join(stored, delivered, ["client_id", "file_name"])
    rows = retained.unionByName(drop_null_keys(delivered, "client_id")).withColumn(
        "delivery", F.coalesce(get_delivery_path("file_name"), F.lit(""))
    )
    client_deliveries = rows.select("client_id", "delivery").distinct()
    latest_deliveries = client_deliveries.groupBy("client_id").agg(
        F.max("delivery").alias("delivery")
    )
    return skew_join(
        rows, latest_deliveries, ["client_id", "delivery"], "left_semi"
    ).select(*stored.columns)


def build_candidate_lists(merged: DataFrame) -> DataFrame:
    """Return merged candidates with their source ``delivery``, if any."""
    return merged.select(
        *CANDIDATE_COLUMNS, get_delivery_path("file_name").alias("delivery")
    )


def compute_signals_by_ticker(forecasts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compute ``(ticker, signal)``. Both inputs must have one row per ticker."""
    signals = compute_ticker_signals(
        forecasts.select("ticker", "trend_180"),
        sentiment.select("ticker", "sentiment", "ss_rank"),
    )
    return signals.select("ticker", F.col("recommendation").alias("signal"))


def detect_signal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return tickers whose ``old_signal`` and ``new_signal`` differ, using null for a missing row."""
    old_signals = before.withColumnRenamed("signal", "old_signal")
    new_signals = after.withColumnRenamed("signal", "new_signal")
    return old_signals.join(new_signals, "ticker", "full").where(
        "old_signal IS DISTINCT FROM new_signal"
    )


def with_signal(lots: DataFrame, signals: DataFrame) -> DataFrame:
    """Add the ticker's ``signal`` to each lot, or null if it has none."""
    return skew_join(lots, signals, "ticker", "left").select(*lots.columns, "signal")


def get_changed_lots(lots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the lots whose ticker's signal changed, with the old and new signals."""
    return skew_join(lots, changes, "ticker").select(
        *lots.columns, "old_signal", "new_signal"
    )


def apply_signal_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the ``signal`` of stored lots whose ticker appears in ``changes``."""
    updates = changes.select("ticker", F.struct("new_signal").alias("update"))
    signal = F.when(F.isnull("update"), F.col("signal")).otherwise(
        F.col("update.new_signal")
    )
    lots = skew_join(stored, updates, "ticker", "left")
    return lots.withColumn("signal", signal).select(*stored.columns)

"""Data quality checks for input defects that would cause joins to drop or duplicate rows."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import (
    flag_matches,
    skew_join,
    drop_null_keys,
    anti_join,
)
from foliomill.distributed.ordered import with_running_aggregates, running_max
from foliomill.functions.clock import seconds_between
from foliomill.functions.numbers import zero_if_null, sum_where

# Accidental whitespace around IDs: spaces, tabs and non-breaking spaces.
PADDING_CHARS = " \t\xa0"
# An identical form resubmitted within this window is treated as an accidental duplicate.
DOUBLE_SUBMIT_WINDOW = timedelta(seconds=10)


def audit_inputs(
    profiles: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    forecasts: DataFrame,
    sentiment: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Report ``bad_rows`` and ``total_rows`` per table and check, including checks that pass.

    Each table is scanned once and aggregated to counts per key; all checks run on those counts.
    """

    def with_fk_flags(counts: DataFrame) -> DataFrame:
        counts = flag_matches(counts, profiles, "client_id", "is_profiled")
        counts = flag_matches(counts, forecasts, "ticker", "has_forecast")
        return flag_matches(counts, quotes, "ticker", "has_quote")

    def count_unmatched(key: str, match_flag: str) -> Column:
        return sum_where(F.isnotnull(key) & ~F.col(match_flag), "count")

    fk_checks = {
        "unknown_client": count_unmatched("client_id", "is_profiled"),
        "no_forecast": count_unmatched("ticker", "has_forecast"),
        "no_quote": count_unmatched("ticker", "has_quote"),
    }
    keys = ["client_id", "ticker"]
    lot_counts = holdings.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.count_if(F.isnull("market_value")).alias("unvalued"),
    )
    null_value_count = zero_if_null(F.sum("unvalued"))
    reports = [
        _report(
            "client_profiles", profiles.groupBy("client_id").count(), ["client_id"]
        ),
        _report("forecasts", forecasts.groupBy("ticker").count(), ["ticker"]),
        _report("sentiment", sentiment.groupBy("ticker").count(), ["ticker"]),
        _report(
            "holdings",
            with_fk_flags(lot_counts),
            keys,
            **fk_checks,
            missing_value=null_value_count,
        ),
        _report(
            "candidates",
            with_fk_flags(candidates.groupBy(*keys).count()),
            keys,
            **fk_checks,
        ),
    ]
    return reduce(DataFrame.union, reports)


def _report(
    table_name: str, counts: DataFrame, keys: list[str], **extra_checks: Column
) -> DataFrame:
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    checks = {
        "null_key": sum_where(~has_key, "count"),
        "repeated_key": sum_where(has_key, F.col("count") - 1),
        **extra_checks,
    }
    totals = counts.agg(
        zero_if_null(F.sum("count")).alias("total_rows"),
        *(bad_rows.alias(name) for name, bad_rows in checks.items()),
    )
    return totals.unpivot("total_rows", list(checks), "check_name", "bad_rows").select(
        F.lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
    )


def find_near_miss_keys(
    tables: dict[str, DataFrame], key: str, reference: DataFrame
) -> DataFrame:
    """Find ``key`` values that fail to match ``reference`` only because of case or padding.

    Each value is returned with its row count and the likely intended reference value. If several
    reference values match, the lowest is used.
    """
    normalized_key = F.upper(F.btrim(key, F.lit(PADDING_CHARS))).alias("plain")
    table_keys = (
        df.select(F.lit(name).alias("table_name"), key) for name, df in tables.items()
    )
    counts = reduce(DataFrame.union, table_keys).groupBy("table_name", key).count()
    canonical_keys = reference.groupBy(normalized_key).agg(
        F.min(key).alias("intended_value")
    )
    unmatched = anti_join(counts, reference, key).select("*", normalized_key)
    return skew_join(unmatched, canonical_keys, "plain").select(
        "table_name",
        F.lit(key).alias("key_column"),
        F.col(key).alias("stored_value"),
        "intended_value",
        F.col("count").alias("row_count"),
    )


def find_double_submits(requests: DataFrame) -> DataFrame:
    """Find requests that duplicate the same client's earlier form within ``DOUBLE_SUBMIT_WINDOW``."""
    submission = F.struct("submitted_at", "request_id").alias("submission")
    form = F.struct("client_id", "risk_class", "amount", "horizon_months").alias("form")
    forms = drop_null_keys(requests, "client_id").select(form, submission)
    lagged = with_running_aggregates(
        forms, ["form"], ["submission"], {"last": running_max("submission")}
    )
    delay = seconds_between("last.submitted_at", "submission.submitted_at")
    return lagged.where(delay <= DOUBLE_SUBMIT_WINDOW.total_seconds()).select(
        "submission.request_id",
        "form.client_id",
        F.col("last.request_id").alias("repeated_request_id"),
        delay.alias("seconds_later"),
    )

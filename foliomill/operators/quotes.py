"""Aggregations over the intraday quote feed, the largest input.

Quotes are ordered by ``ts`` and then ``seq``, never by arrival. A resent quote is an exact
duplicate and counts once. The feed can be heavily skewed toward a single ticker, so no operator
puts all of a ticker's quotes into one window partition or one array.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.as_of import as_of_join
from foliomill.distributed.joins import first_per_key, skew_join
from foliomill.distributed.ordered import (
    median_per_key,
    with_running_aggregates,
    running_max,
)
from foliomill.functions.clock import (
    is_within_day,
    timestamp_literal,
    interval_start,
    seconds_between,
    utc_day,
    utc_hour,
)
from foliomill.functions.numbers import zero_if_null, positive_or_null, relative_change
from foliomill.storage.workspace import materialize

TICKER_DAY_KEY = ["ticker", "quote_date"]

# A quote is an outlier if it is above or below its daily median by more than this factor.
OUTLIER_FACTOR = 2
# A gap between quotes longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
BAND_PERCENTILE_ACCURACY = 500

_OHLC_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def with_quote_date(quotes: DataFrame) -> DataFrame:
    """Add ``quote_date``, the UTC date of each quote."""
    return quotes.withColumn("quote_date", utc_day("ts"))


def with_quote_hour(quotes: DataFrame) -> DataFrame:
    """Add ``quote_hour``, the UTC hour label of each quote."""
    return quotes.withColumn("quote_hour", utc_hour("ts"))


def _quote_order_key() -> Column:
    """Pack ``ts`` and ``seq`` into one number. Unlike a struct, it aggregates without a sort."""
    return F.expr(f"CAST(unix_micros(ts) AS decimal(18, 0)) * {2**64} + seq")


def filter_as_of(quotes: DataFrame, as_of: datetime) -> DataFrame:
    """Keep quotes at or before ``as_of``."""
    return quotes.where(F.col("ts") <= timestamp_literal(as_of))


def filter_valid_closes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive ``close_price``, without deduplicating."""
    return quotes.where(F.col("close_price") > 0).select(
        "seq", "ticker", "ts", "close_price"
    )


def filter_valid_adjusted_closes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive ``adj_close``, without deduplicating."""
    return quotes.where(F.col("adj_close") > 0).select(
        "seq", "ticker", "ts", "adj_close"
    )


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Return each ticker's latest quote, with ``adj_close`` as ``market_price`` even if null."""
    keyed = quotes.withColumn("moment", _quote_order_key())
    return keyed.groupBy("ticker").agg(
        F.max("ts").alias("quote_ts"),
        F.max_by("seq", "moment").alias("quote_seq"),
        F.max_by("adj_close", "moment").alias("market_price"),
    )


def get_closes_for_day(quotes: DataFrame, day: date) -> DataFrame:
    """Return the closes for a UTC day, including null prices and duplicates."""
    return quotes.where(is_within_day(F.col("ts"), day)).select(
        "seq", "ticker", "ts", "close_price"
    )


def first_closes(quotes: DataFrame) -> DataFrame:
    """Return the first quote per ticker and day, which is the close shown on the quote board."""
    keyed = with_quote_date(quotes).withColumn("moment", _quote_order_key())
    first_values = (
        F.min_by(name, "moment").alias(name) for name in ("seq", "close_price")
    )
    return keyed.groupBy(*TICKER_DAY_KEY).agg(F.min("ts").alias("ts"), *first_values)


def to_single_quote_bars(closes: DataFrame, keys: list[str]) -> DataFrame:
    """Convert deduplicated ``closes`` to one OHLC bar per quote, as input to ``merge_bars``."""
    return closes.select(
        *keys,
        *(F.col("close_price").alias(name) for name in _OHLC_COLUMNS),
        F.lit(1).cast("bigint").alias("quote_count"),
        _quote_order_key().alias("opened"),
        _quote_order_key().alias("closed"),
    )


def merge_bars(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial bars, in any order, into one bar per key. The bars must not share quotes."""
    return bars.groupBy(*keys).agg(
        F.min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "closed").alias("close_price"),
        F.sum("quote_count").alias("quote_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def finalize_bars(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Select the keys, OHLC prices and quote count, dropping the columns used only for merging."""
    return bars.select(*keys, *_OHLC_COLUMNS, "quote_count")


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low, close and quote count per ticker and day."""
    closes = with_quote_date(filter_valid_closes(quotes).distinct())
    return finalize_bars(
        merge_bars(to_single_quote_bars(closes, TICKER_DAY_KEY), TICKER_DAY_KEY),
        TICKER_DAY_KEY,
    )


def with_day_change(bars: DataFrame) -> DataFrame:
    """Add ``day_change``, the relative change in close since the ticker's previous daily bar."""
    prev_close = F.lag("close_price").over(
        Window.partitionBy("ticker").orderBy("quote_date")
    )
    return bars.withColumn("day_change", relative_change("close_price", prev_close))


def build_partial_sessions(closes: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated ``closes`` per ticker and time bucket for ``merge_sessions``.

    A bucket is ``SESSION_GAP`` long, so its quotes always belong to the same session.
    """
    return (
        closes.groupBy("ticker", interval_start("ts", SESSION_GAP).alias("interval"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("quote_count"),
        )
        .drop("interval")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a ticker's sessions that overlap or are at most ``SESSION_GAP`` apart.

    A window partition holds a few rows per hour of a ticker's history, regardless of quote volume.
    """
    window = Window.partitionBy("ticker").orderBy("first_ts", "last_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_seconds = seconds_between(prev_end, "first_ts")
    return (
        sessions.withColumn("starts_anew", gap_seconds > SESSION_GAP.total_seconds())
        .withColumn("spell_no", F.count_if("starts_anew").over(window))
        .groupBy("ticker", "spell_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("quote_count").alias("quote_count"),
        )
        .drop("spell_no")
    )


def compute_feed_health(quotes: DataFrame) -> DataFrame:
    """Count distinct, duplicate, invalid and late quotes per ticker and day.

    A quote is late if an earlier arrival (a lower ``seq``) of its ticker has a later ``ts``.
    """
    is_invalid = F.isnull(positive_or_null(F.col("close_price"))).alias("unusable")
    arrivals = quotes.select(
        "ticker", "seq", "ts", is_invalid, F.lit(1).alias("copies")
    )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("ticker", "seq", "ts", "unusable").agg(
            F.sum("copies").alias("copies")
        )

    aggregates = {"earlier_ts": running_max("ts"), "earlier_seq": running_max("seq")}
    enriched = with_running_aggregates(
        arrivals, ["ticker"], ["seq"], aggregates, merge_duplicates
    )
    is_original = ~F.col("earlier_seq").eqNullSafe(F.col("seq"))
    lag = positive_or_null(seconds_between("ts", "earlier_ts"))
    return (
        with_quote_date(enriched)
        .groupBy(*TICKER_DAY_KEY)
        .agg(
            F.count_if(is_original).alias("quote_count"),
            (F.sum("copies") - F.count_if(is_original)).alias("resent_rows"),
            F.count_if(is_original & F.col("unusable")).alias("unusable"),
            F.count_if(is_original & lag.isNotNull()).alias("late_quotes"),
            zero_if_null(F.max(lag)).alias("max_lag_seconds"),
        )
    )


def find_outliers(quotes: DataFrame) -> DataFrame:
    """Return valid quotes that are far from the exact median for their ticker and day.

    The median lies between a day's low and high, so only days with a wide price range can contain
    an outlier. One cheap aggregation prunes all other days before any sorting.
    """
    price = F.col("close_price")
    median = F.col("day_median")
    closes = with_quote_date(filter_valid_closes(quotes))
    day_ranges = closes.groupBy(*TICKER_DAY_KEY).agg(
        (F.max(price) > OUTLIER_FACTOR * F.min(price)).alias("is_wide")
    )
    wide_days = materialize(day_ranges.where("is_wide").select(*TICKER_DAY_KEY))
    candidates = materialize(
        skew_join(closes, wide_days, TICKER_DAY_KEY, "left_semi").distinct()
    )
    day_medians = median_per_key(
        candidates, TICKER_DAY_KEY, "close_price", "day_median"
    )
    return (
        skew_join(candidates, day_medians, TICKER_DAY_KEY)
        .where((price > median * OUTLIER_FACTOR) | (price < median / OUTLIER_FACTOR))
        .select("seq", "ticker", "ts", "close_price", "day_median")
    )


def compute_price_bands(quotes: DataFrame) -> DataFrame:
    """Compute each ticker's exact valid quote count and approximate p05, p50 and p95 close."""
    bands = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "close_price", list(bands.values()), BAND_PERCENTILE_ACCURACY
    )
    return (
        filter_valid_closes(quotes)
        .drop("ts")
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("quote_count"),
            *(estimates[index].alias(name) for index, name in enumerate(bands)),
        )
    )


def compute_forecast_accuracy(predicted: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute per-ticker relative errors of predicted prices against each day's last close."""
    last_close = F.max_by("close_price", _quote_order_key()).alias("close_price")
    closes = (
        with_quote_date(filter_valid_closes(quotes))
        .groupBy(*TICKER_DAY_KEY)
        .agg(last_close)
    )
    joined = closes.join(
        predicted.withColumnRenamed("price_date", "quote_date"), TICKER_DAY_KEY
    )
    error = relative_change("price", "close_price")
    return joined.groupBy("ticker").agg(
        F.count("*").alias("days_compared"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.max(F.abs(error)).alias("max_abs_error"),
    )


def get_price_targets(forecasts: DataFrame) -> DataFrame:
    """Return the 30-day target price and direction of each ticker's first forecast, if not flat."""
    direction = F.when(F.col("day_30") > F.col("day_0"), "Up").otherwise("Down")
    return (
        first_per_key(forecasts, "ticker")
        .where("day_0 > 0 AND day_30 > 0 AND day_30 != day_0")
        .select(
            "ticker",
            direction.alias("direction"),
            F.col("day_30").alias("target_price"),
        )
    )


def find_target_hits(quotes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return valid quotes that reach or cross their ticker's target price."""
    close = F.col("close_price")
    target = F.col("target_price")
    is_hit = F.when(F.col("direction") == "Up", close >= target).otherwise(
        close <= target
    )
    hits = skew_join(filter_valid_closes(quotes), targets, "ticker").where(is_hit)
    return hits.selectExpr(
        *targets.columns, "seq AS quote_seq", "ts AS reached_at", "close_price"
    )


def compute_buy_outcomes(buys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each buy's entry price at request time, its latest price and the relative gain."""
    prices = filter_valid_adjusted_closes(quotes)
    priced_buys = as_of_join(buys, prices, "ticker", "submitted_at")
    return skew_join(priced_buys, latest_prices(prices), "ticker", "left").select(
        "request_id",
        "candidate_seq",
        "ticker",
        F.col("event.ts").alias("entry_ts"),
        F.col("event.adj_close").alias("entry_price"),
        F.col("market_price").alias("latest_price"),
        relative_change("market_price", "event.adj_close").alias("gain"),
    )


def buy_fills(buys: DataFrame, closes: DataFrame, timeout: timedelta) -> DataFrame:
    """Match each buy to the first close less than ``timeout`` after its request, or drop it.

    Only quotes in the same time bucket as a buy of their ticker, or the next one, need sorting.
    """
    request_bucket = interval_start("submitted_at", timeout)
    buckets = F.explode(F.array(request_bucket, request_bucket + F.lit(timeout))).alias(
        "interval"
    )
    buy_keys = materialize(buys.select("ticker", buckets).distinct())
    bucketed = closes.withColumn("interval", interval_start("ts", timeout))
    relevant = skew_join(bucketed, buy_keys, buy_keys.columns, "left_semi").select(
        *closes.columns
    )
    matched = as_of_join(
        buys, materialize(relevant), "ticker", "submitted_at", forward=True
    )
    within_timeout = (
        seconds_between("submitted_at", "event.ts") < timeout.total_seconds()
    )
    return matched.where(within_timeout).select(
        *buys.columns,
        F.col("event.seq").alias("quote_seq"),
        F.col("event.ts").alias("fill_ts"),
        F.col("event.close_price").alias("fill_price"),
    )

"""Streaming jobs that consume market quotes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import max_row_per_key, min_row_per_key, skew_join
from foliomill.functions.clock import DEFAULT_AS_OF, interval_start, utc_hour
from foliomill.functions.numbers import positive_or_null
from foliomill.operators import advice, quotes, valuation
from foliomill.plans.advice_run import ADVICE_INPUTS, AdviceRun
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs, Table, create_empty_df
from foliomill.storage.workspace import materialize
from foliomill.streaming.runner import AVAILABLE_NOW, Refresh, read_stream, run_stream

BAR_DURATION = timedelta(minutes=5)


def stream_quote_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a snapshot of the latest adjusted price per ticker.

    Late-arriving quotes that are older than the ticker's stored quote are ignored.
    """
    snapshot_table = Outputs(spark, output_dir).table("live_quote_snapshot")

    def upsert(updates: DataFrame, _batch_id: int | None) -> None:
        snapshot_table.merge(updates, _get_latest_prices)

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    return run_stream(
        quotes.latest_prices(quote_stream), upsert, snapshot_table, refresh
    )


def stream_quote_board(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain the quote board, which shows the daily close for every advice row.

    The board joins two tables: its entries (the advice for all tickers) and the first close per
    ticker and day. A late quote therefore updates one row, however many entries reference it.
    A ticker is included once it has at least one quote at or before ``as_of``.
    """
    outputs = Outputs(spark, output_dir)
    inputs = read_inputs(spark, input_dir, check=set(ADVICE_INPUTS) - {"market_quotes"})
    run = AdviceRun(inputs, as_of)
    all_advice = advice.build_all_advice(
        run.served, inputs.candidates, inputs.holdings, run.signals
    )
    entries = outputs.publish(
        "live_board_entries", advice.build_quote_board_entries(all_advice)
    )
    closes_table = outputs.table("live_board_closes", partition_by="quote_date")

    def upsert(batch: DataFrame, _batch_id: int | None) -> None:
        closes_table.merge(quotes.first_closes(batch), quotes.first_closes)

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    first_closes = run_stream(quote_stream, upsert, closes_table, refresh)
    quoted_tickers = (
        quotes.filter_as_of(first_closes, as_of).select("ticker").distinct()
    )
    return advice.build_daily_quote_board(
        entries, advice.filter_quoted(first_closes, quoted_tickers)
    )


def stream_quote_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Archive deduplicated quotes by date, quarantining those without a valid price.

    Duplicates are detected no matter how late they arrive. The lookup is pruned to the quote's date
    partition and, within it, to the files that overlap the hours in the batch.
    """
    outputs = Outputs(spark, output_dir)
    archive_table = outputs.table("quote_archive", partition_by="quote_date")
    quarantine_table = outputs.table("unpriced_quotes", partition_by="quote_date")

    def archive_batch(batch: DataFrame, batch_id: int | None) -> None:
        close = positive_or_null(F.col("close_price"))
        adj_close = positive_or_null(F.col("adj_close"))
        is_priced = close.isNotNull() | adj_close.isNotNull()
        with_date = quotes.with_quote_date(batch)
        price_columns = close.alias("close_price"), adj_close.alias("adj_close")
        valid_quotes = with_date.where(is_priced).select(
            "seq", "ticker", "ts", "quote_date", *price_columns
        )
        time_filter = (
            _build_batch_time_filter(batch) if archive_table.exists() else None
        )
        for table, df in (
            (quarantine_table, with_date.where(~is_priced)),
            (archive_table, valid_quotes),
        ):
            table.append(table.new_among(df.distinct(), ["seq"], time_filter), batch_id)

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    return run_stream(quote_stream, archive_batch, archive_table, refresh)


def stream_five_minute_bars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain five-minute OHLC bars per ticker.

    Deduplicated quotes are aggregated into partial bars, which are merged into the stored bars.
    Quotes and bars are both partitioned by hour, so a batch reads and rewrites only the partitions
    that its quotes fall in.
    """
    outputs = Outputs(spark, output_dir)
    dedup_table = outputs.table("five_minute_bar_quotes", partition_by="quote_hour")
    bars_table = outputs.table("five_minute_bars", partition_by="quote_hour")
    keys = ["ticker", "bar_start", "quote_hour"]

    def upsert(batch: DataFrame, batch_id: int | None) -> None:
        new_quotes = _record_and_deduplicate_quotes(dedup_table, batch, batch_id)
        with_bar_start = new_quotes.withColumn(
            "bar_start", interval_start("ts", BAR_DURATION)
        )
        updates = quotes.merge_bars(
            quotes.to_single_quote_bars(with_bar_start, keys), keys
        )
        bars_table.merge(
            updates,
            lambda partial_bars: quotes.merge_bars(partial_bars, keys),
            batch_id,
        )

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    return quotes.finalize_bars(
        run_stream(quote_stream, upsert, bars_table, refresh), ["ticker", "bar_start"]
    )


def stream_quote_spells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each ticker's quotes to show when its price went stale.

    Sessions are partitioned by their end hour. A batch rewrites only the partitions that contain or
    receive a session that its quotes belong to.
    """
    outputs = Outputs(spark, output_dir)
    dedup_table = outputs.table("quote_spell_quotes", partition_by="quote_hour")
    sessions_table = outputs.table("quote_spells", partition_by="last_hour")

    def update_sessions(batch: DataFrame, batch_id: int | None) -> None:
        sessions = quotes.build_partial_sessions(
            _record_and_deduplicate_quotes(dedup_table, batch, batch_id)
        )
        hours = []
        if sessions_table.exists():
            sessions = materialize(sessions)
            hours = _get_affected_session_hours(sessions_table, sessions)
            sessions = sessions.unionByName(
                sessions_table.read(hours).drop("last_hour")
            )
        merged = quotes.merge_sessions(sessions).withColumn(
            "last_hour", utc_hour("last_ts")
        )
        sessions_table.replace(merged, hours, batch_id)

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    return run_stream(quote_stream, update_sessions, sessions_table, refresh).drop(
        "last_hour"
    )


def stream_live_aum(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each client's live AUM, initialized from the stored market values.

    Any batch affects most clients, so totals are recomputed from pre-aggregated positions. Unlike
    applying deltas, this is idempotent and does not accumulate rounding error.
    """
    outputs = Outputs(spark, output_dir)
    prices_table = outputs.table("live_aum_prices")
    aum_table = outputs.table("live_aum")
    positions = materialize(
        valuation.aggregate_live_positions(read_inputs(spark, input_dir).holdings)
    )
    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    latest_prices = quotes.latest_prices(
        quotes.filter_valid_adjusted_closes(quote_stream)
    )
    if not aum_table.exists():
        aum_table.replace(
            valuation.compute_live_aum(
                positions, create_empty_df(spark, latest_prices.schema)
            )
        )

    def update_aum(updates: DataFrame, _batch_id: int | None) -> None:
        prices_table.merge(updates, _get_latest_prices)
        aum_table.replace(valuation.compute_live_aum(positions, prices_table.read()))

    return run_stream(latest_prices, update_aum, aum_table, refresh)


def stream_target_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Raise one alert per ticker for the earliest quote that reaches its 30-day forecast.

    An alert is written in the same batch as its quote, and updated if an earlier hit arrives late.
    """
    alerts_table = Outputs(spark, output_dir).table("target_alerts")
    targets = materialize(
        quotes.get_price_targets(read_inputs(spark, input_dir).forecasts)
    )

    def get_earliest_hits(hits: DataFrame) -> DataFrame:
        return min_row_per_key(hits, "ticker", ["reached_at", "quote_seq"])

    def upsert(batch: DataFrame, _batch_id: int | None) -> None:
        alerts_table.merge(
            get_earliest_hits(quotes.find_target_hits(batch, targets)),
            get_earliest_hits,
        )

    quote_stream = read_stream(spark, input_dir, "market_quotes", refresh)
    return run_stream(quote_stream, upsert, alerts_table, refresh)


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return max_row_per_key(prices, "ticker", ["quote_ts", "quote_seq"])


def _record_and_deduplicate_quotes(
    dedup_table: Table, batch: DataFrame, batch_id: int | None
) -> DataFrame:
    """Record the batch's valid quotes and return those not seen in an earlier batch."""
    valid_quotes = quotes.with_quote_hour(quotes.filter_valid_closes(batch).distinct())
    dedup_table.append_new(valid_quotes, ["seq"], batch_id)
    return dedup_table.read_last_write()


def _build_batch_time_filter(batch: DataFrame) -> Column:
    """Build a predicate that matches ``ts`` within the batch's min/max range for any hour."""
    micros = F.unix_micros("ts")
    hourly_bounds = (
        batch.groupBy(utc_hour("ts")).agg(F.min(micros), F.max(micros)).collect()
    )
    template = "ts BETWEEN timestamp_micros({1}) AND timestamp_micros({2})"
    return F.expr(
        " OR ".join(template.format(*bounds) for bounds in hourly_bounds) or "false"
    )


def _get_affected_session_hours(
    sessions_table: Table, partial_sessions: DataFrame
) -> list[str]:
    """Return the end hours of the partial sessions and of the stored sessions they merge with."""
    bounds = partial_sessions.select(
        "ticker",
        (F.col("first_ts") - quotes.SESSION_GAP).alias("earliest"),
        (F.col("last_ts") + quotes.SESSION_GAP).alias("latest"),
    )
    first_hour = bounds.agg(utc_hour(F.min("earliest"))).first()[0]
    candidates = sessions_table.read(
        [
            hour
            for hour in sessions_table.partitions()
            if first_hour and hour >= first_hour
        ]
    )
    overlapping = skew_join(candidates, bounds, "ticker").where(
        "first_ts <= latest AND last_ts >= earliest"
    )
    return sessions_table.partitions_of(
        overlapping.select("last_hour").union(
            partial_sessions.select(utc_hour("last_ts"))
        )
    )

"""Streaming jobs that consume advice requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import min_row_per_key
from foliomill.distributed.together import run_concurrently
from foliomill.functions.clock import DEFAULT_AS_OF, utc_hour
from foliomill.operators import advice, quotes, triage
from foliomill.plans.advice_run import ADVICE_INPUTS, AdviceRun
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize
from foliomill.streaming.runner import AVAILABLE_NOW, Refresh, read_stream, run_stream

# Exclusive upper bound on the time between a buy request and the quote that fills it.
MAX_FILL_DELAY = timedelta(minutes=5)


def stream_request_advice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Process each incoming request exactly once and return a summary per request.

    Recommendations, target positions and unserved requests are appended to separate tables. A
    request is added to the summary only after all three writes succeed, and duplicates in later
    files are ignored. The summary is partitioned by submission hour, so deduplication reads only
    the partitions that the batch touches.
    """
    inputs = read_inputs(spark, input_dir, check=set(ADVICE_INPUTS) - {"requests"})
    outputs = Outputs(spark, output_dir)
    unserved_table = outputs.table("live_unserved_requests")
    positions_table = outputs.table("live_target_portfolio")
    recommendations_table = outputs.table("live_recommendations")
    summary_table = outputs.table("live_answers", partition_by="request_hour")
    quoted_tickers = AdviceRun(inputs, as_of).quoted

    def process_requests(batch: DataFrame, batch_id: int | None) -> None:
        with_hour = batch.withColumn("request_hour", utc_hour("submitted_at"))
        new_requests = materialize(summary_table.new_among(with_hour, ["request_id"]))
        run = AdviceRun(inputs.of_requests(new_requests), as_of)
        triaged = materialize(run.triaged)
        run.served, run.quoted = triage.filter_served(triaged), quoted_tickers
        run_concurrently(
            spark,
            lambda: unserved_table.append(triage.filter_unserved(triaged), batch_id),
            lambda: positions_table.append(run.target_portfolio, batch_id),
            lambda: recommendations_table.append(run.recommendations, batch_id),
        )
        summaries = advice.summarize_requests(
            triaged, recommendations_table.read_last_write(), run.totals
        )
        request_hours = new_requests.select("request_id", "request_hour")
        summary_table.append(summaries.join(request_hours, "request_id"), batch_id)

    request_stream = read_stream(spark, input_dir, "requests", refresh)
    return run_stream(request_stream, process_requests, summary_table, refresh).drop(
        "request_hour"
    )


def stream_buy_fills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: Refresh = AVAILABLE_NOW,
) -> DataFrame:
    """Match each recommended buy with the first price quoted within five minutes of its request.

    Buys and quotes are both stored in hourly partitions, so either may arrive first. Each batch
    joins its new rows to the other side's partitions in the fill window and keeps the earliest fill.
    """
    inputs = read_inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    buys_table = outputs.table("buy_fill_buys", partition_by="request_hour")
    quotes_table = outputs.table("buy_fill_quotes", partition_by="quote_hour")
    fills_table = outputs.table("buy_fills", partition_by="request_hour")

    def get_earliest_fills(df: DataFrame) -> DataFrame:
        return min_row_per_key(
            df, ["request_id", "candidate_seq"], ["fill_ts", "quote_seq"]
        )

    def upsert_fills(batch: DataFrame, batch_id: int | None) -> None:
        batch_inputs = inputs.of_requests(batch.where(F.isnotnull("request_id")))
        buys = triage.get_requested_buys(
            batch_inputs.requests, batch_inputs.client_profiles, batch_inputs.candidates
        )
        buys_with_hour = buys.withColumn("request_hour", utc_hour("submitted_at"))
        run_concurrently(
            spark,
            lambda: buys_table.append(buys_with_hour, batch_id),
            lambda: quotes_table.append(
                quotes.with_quote_hour(quotes.filter_valid_closes(batch)), batch_id
            ),
        )

        new_buys = buys_table.read_last_write()
        new_quotes = quotes_table.read_last_write()
        stored_quotes = quotes_table.read(
            _get_covered_hours(new_buys, "submitted_at", MAX_FILL_DELAY)
        )
        fills = quotes.buy_fills(new_buys, stored_quotes, MAX_FILL_DELAY)
        if fills_table.exists():
            stored_buys = buys_table.read(
                _get_covered_hours(new_quotes, "ts", -MAX_FILL_DELAY)
            )
            fills = materialize(
                fills.union(quotes.buy_fills(stored_buys, new_quotes, MAX_FILL_DELAY))
            )
        fills_table.merge(fills, get_earliest_fills)

    combined_stream = read_stream(spark, input_dir, "requests", refresh).unionByName(
        read_stream(spark, input_dir, "market_quotes", refresh),
        allowMissingColumns=True,
    )
    return run_stream(combined_stream, upsert_fills, fills_table, refresh).drop(
        "submitted_at", "request_hour"
    )


def _get_covered_hours(df: DataFrame, ts: str, offset: timedelta) -> list[str]:
    """Return the distinct hours of ``ts`` and ``ts + offset``. The offset must be under an hour."""
    hours = F.explode(F.array(utc_hour(ts), utc_hour(F.col(ts) + offset)))
    return [row[0] for row in df.select(hours).distinct().collect()]

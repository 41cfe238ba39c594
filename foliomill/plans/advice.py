"""Jobs that process advice requests and report on the resulting recommendations."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.functions.clock import DEFAULT_AS_OF, timestamp_literal
from foliomill.functions.rules import HORIZON_MONTHS
from foliomill.operators import advice, quotes, triage
from foliomill.plans.advice_run import (
    ADVICE_INPUTS,
    TARGET_INPUTS,
    TRIAGE_INPUTS,
    AdviceRun,
)
from foliomill.plans.stored_tables import with_stored_tables
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize

log = logging.getLogger(__name__)


def request_triage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each request's resolved risk class, or the reason it cannot be served.

    Each row includes the candidate and buy counts for that class. Unserved requests are also
    published as a separate table for advisers to follow up.
    """
    outputs = Outputs(spark, output_dir)
    run = AdviceRun(read_inputs(spark, input_dir, check=TRIAGE_INPUTS))
    triaged = outputs.publish("request_triage", run.request_triage)
    outputs.publish("unserved_requests", triage.filter_unserved(triaged))
    return triaged


def holding_signals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive a Hold or Sell signal from trend and sentiment for each holding with a forecast.

    If a ticker has multiple forecast or sentiment rows, the holding gets one row per combination
    so that conflicting signals stay visible.
    """
    inputs = read_inputs(spark, input_dir)
    signals = advice.join_holding_signals(
        inputs.holdings, materialize(AdviceRun(inputs).signals)
    )
    return Outputs(spark, output_dir).publish("holding_signals", signals)


def recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    database: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Build recommendations for all requests from risk-matched candidates and holding signals.

    Requests that cannot be served are published to ``unserved_requests`` with the reason.
    Tables that exist in ``database`` are read from the catalog. Tables with merged deliveries
    are read from ``stored_dir``, the output directory of the merge jobs.
    """
    inputs = read_inputs(spark, input_dir, ADVICE_INPUTS, database)
    if stored_dir:
        inputs = with_stored_tables(inputs, Outputs(spark, stored_dir))
    run = AdviceRun(inputs, as_of)
    run.prepare_with_reasons()
    outputs = Outputs(spark, output_dir)
    recommendations_df, _ = run_concurrently(
        spark,
        lambda: outputs.publish("recommendations", run.recommendations),
        lambda: outputs.publish(
            "unserved_requests", triage.filter_unserved(run.triaged)
        ),
    )
    return recommendations_df


def quote_board(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the previous close and a trend colour for each recommendation.

    The close is the first quote of the previous calendar day. After a weekend or a holiday there is
    no such quote, so the price is null.
    """
    run = AdviceRun(read_inputs(spark, input_dir, check=ADVICE_INPUTS), as_of)
    return Outputs(spark, output_dir).publish("quote_board", run.quote_board)


def price_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish price chart data for each advised ticker, partitioned by horizon.

    A chart covers the latest 25 or 50 trading days, or the full history, on the trading calendar
    shared by all tickers. Tickers without a forecast series are excluded.
    """
    run = AdviceRun(read_inputs(spark, input_dir, check=TARGET_INPUTS), as_of)
    return Outputs(spark, output_dir).publish(
        "price_history", run.price_history, "horizon_months"
    )


def single_client_advice(
    spark: SparkSession,
    input_dir: str,
    client_id: str = "CL000000008",
    risk_class: int | None = None,
    amount: int = 1000,
    horizon_months: int = 1,
    as_of: datetime = DEFAULT_AS_OF,
    database: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Return recommendations for one ad hoc request, with current and target AUM on each row.

    ``risk_class`` defaults to the client's stored profile. If the request cannot be served, the
    result is empty and the reason is logged as a warning. See ``recommendations`` for ``database``
    and ``stored_dir``.
    """
    if amount < 0:
        raise ValueError(f"The amount must not be negative, but is {amount}")
    if horizon_months not in HORIZON_MONTHS:
        raise ValueError(
            f"The horizon must be one of {HORIZON_MONTHS}, not {horizon_months}"
        )
    request = spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(client_id).cast("string").alias("client_id"),
        F.lit(risk_class).cast("int").alias("risk_class"),
        F.lit(amount).cast("bigint").alias("amount"),
        F.lit(horizon_months).alias("horizon_months"),
        timestamp_literal(as_of).alias("submitted_at"),
    )
    inputs = read_inputs(spark, input_dir, set(ADVICE_INPUTS) - {"requests"}, database)
    if stored_dir:
        inputs = with_stored_tables(inputs, Outputs(spark, stored_dir))
    run = AdviceRun(inputs.of_client(client_id).with_tables(requests=request), as_of)
    if run.served.isEmpty():
        log.warning(
            "Client %s gets no advice: %s", client_id, run.triaged.first().status
        )
    aum_totals = run.totals.select("request_id", "current_aum", "target_aum")
    return run.recommendations.join(F.broadcast(aum_totals), "request_id").drop(
        "request_id"
    )


def client_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the client IDs that advisers can select, in sorted order."""
    return triage.list_clients(read_inputs(spark, input_dir).client_profiles)


def risk_profile_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the risk classes available to a request, in display order."""
    return triage.list_risk_profiles(read_inputs(spark, input_dir).candidates)


def advised_tickers(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the distinct tickers in each request's advice, in the order they first appear.

    Candidates sort before holdings. Clients use this list to select a chart.
    """
    run = AdviceRun(read_inputs(spark, input_dir, check=TARGET_INPUTS), as_of)
    return advice.get_advised_tickers(run.served, run.advised_rows())


def forecast_coverage(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report forecast and historical price coverage and the request count per advised ticker.

    A ticker missing either series is advised without a chart, so this report helps prioritize
    which data gaps to fill.
    """
    inputs = read_inputs(spark, input_dir, check=TARGET_INPUTS)
    advised_rows = AdviceRun(inputs, as_of).advised_rows()
    return advice.compute_forecast_coverage(
        advised_rows, inputs.prices, inputs.forecast_prices
    )


def top_buy_candidates(
    spark: SparkSession, input_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` buy candidates per request, ranked by expected gain.

    The gain is measured from the day-0 forecast price to the horizon price. Candidates are
    excluded unless both prices are positive.
    """
    inputs = read_inputs(spark, input_dir, check=TRIAGE_INPUTS)
    served = triage.get_served_requests(
        inputs.requests, inputs.client_profiles, inputs.candidates
    )
    return advice.top_buy_candidates(served, inputs.candidates, inputs.forecasts, count)


def advice_conflicts(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find requests with both a Sell and a Buy or Hold recommendation for the same ticker.

    Conflicts arise when a held ticker is also a candidate, or its duplicate forecast or sentiment
    rows disagree. Each row has the Buy, Hold and Sell counts for one request and ticker.
    """
    inputs = read_inputs(spark, input_dir, check=ADVICE_INPUTS)
    run = AdviceRun(inputs, as_of)
    return advice.find_advice_conflicts(
        run.served, inputs.candidates, inputs.holdings, run.signals, run.quoted
    )


def candidate_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find candidates whose denormalized forecast or sentiment differs from the source tables.

    Flags mark mismatches in prices, trend, risk class and sentiment. An affected client is shown
    one forecast while the buy is valued with another.
    """
    inputs = read_inputs(spark, input_dir)
    return advice.detect_candidate_drift(
        inputs.candidates, inputs.forecasts, inputs.sentiment
    )


def buy_advice_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the return on each recommended buy since its request was submitted.

    The entry price is the last valid adjusted close as of the request, and the gain is measured
    to the latest one in the feed. Buys without quotes are retained with nulls.
    """
    inputs = read_inputs(spark, input_dir, check=TRIAGE_INPUTS)
    buys = triage.get_requested_buys(
        inputs.requests, inputs.client_profiles, inputs.candidates
    )
    return quotes.compute_buy_outcomes(materialize(buys), inputs.market_quotes)

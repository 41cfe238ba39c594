"""Intermediate tables of an advice run, for tracing how a client's advice was derived.

Each job returns the output of one step and uses the same operators as the full run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import flag_matches, skew_join, semi_join
from foliomill.functions import rules
from foliomill.functions.clock import DEFAULT_AS_OF, utc_day
from foliomill.functions.numbers import round_to_hundredths
from foliomill.operators import advice, portfolio, prices, quotes, triage
from foliomill.plans.advice_run import AdviceRun
from foliomill.plans.loading import POSITIONS_QUERY
from foliomill.sources.inputs import Inputs, read_inputs, run_sql
from foliomill.sources.tables import Outputs

_BUY = ["request_id", "candidate_seq", "ticker"]


def scan_table(
    spark: SparkSession, input_dir: str, name: str = "holdings"
) -> DataFrame:
    """Return an input table as jobs read it: validated, typed, with non-finite numbers as null."""
    return read_inputs(spark, input_dir).table(name)


def scan_sql(
    spark: SparkSession, input_dir: str, query: str = POSITIONS_QUERY
) -> DataFrame:
    """Run a SQL query that references the input tables by name."""
    return run_sql(spark, read_inputs(spark, input_dir), query)


def write_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    query: str = POSITIONS_QUERY,
    file_format: str = "csv",
) -> DataFrame:
    """Run a SQL query against the input tables and export the result as CSV or Parquet."""
    result_df = scan_sql(spark, input_dir, query)
    return Outputs(spark, output_dir).publish(
        "query_result", result_df, file_format=file_format
    )


def filter_client(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter holdings to clients that have submitted a request."""
    inputs = read_inputs(spark, input_dir)
    return semi_join(inputs.holdings, inputs.requests, "client_id")


def join_client_holdings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each profile row to its client's holdings."""
    inputs = read_inputs(spark, input_dir)
    return portfolio.join_client_positions(
        inputs.client_profiles, inputs.holdings
    ).select(
        "profile_seq",
        "holding_seq",
        "client_id",
        "risk_profile",
        *portfolio.POSITION_COLUMNS
    )


def project_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the portfolio report columns from each client's positions."""
    return join_client_holdings(spark, input_dir).select(
        "client_id", *portfolio.POSITION_COLUMNS
    )


def round_market_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round each holding's market value to whole dollars, as used in the totals."""
    return portfolio.with_rounded_market_value(read_inputs(spark, input_dir).holdings)


def resolve_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each request's risk class, falling back to the client's stored profile."""
    inputs = read_inputs(spark, input_dir)
    resolved = triage.resolve_risk(inputs.requests, inputs.client_profiles)
    return resolved.select("request_id", "client_id", "risk_profile", "risk_class")


def eligible_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the requests eligible for advice, flagging whether the client has holdings."""
    inputs = read_inputs(spark, input_dir)
    return flag_matches(
        _load_served_requests(inputs), inputs.holdings, "client_id", "has_holdings"
    ).select(
        "request_id", *triage.SHORTLIST_KEY, "amount", "horizon_months", "has_holdings"
    )


def unserved_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the requests that receive no advice, with the reason."""
    return triage.filter_unserved(AdviceRun(read_inputs(spark, input_dir)).triaged)


def filter_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the candidates that match each served request's risk class."""
    inputs = read_inputs(spark, input_dir)
    matched_candidates = triage.join_candidates(
        _load_served_requests(inputs), inputs.candidates
    )
    renamed = matched_candidates.withColumnRenamed("seq", "candidate_seq")
    return renamed.select(*_BUY, "risk_class", "buy_flag")


def filter_buys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the matching candidates to buy for each served request."""
    inputs = read_inputs(spark, input_dir)
    return triage.get_requested_buys(
        inputs.requests, inputs.client_profiles, inputs.candidates
    )


def candidate_horizon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the advice for candidates, priced at each request's horizon."""
    inputs = read_inputs(spark, input_dir)
    return advice.build_candidate_advice(
        _load_served_requests(inputs), inputs.candidates
    )


def join_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each holding to its ticker's sentiment, without applying defaults."""
    inputs = read_inputs(spark, input_dir)
    return advice.with_sentiment(inputs.holdings, inputs.sentiment).selectExpr(
        "seq AS holding_seq",
        "sentiment_seq",
        "client_id",
        "ticker",
        "sentiment",
        "ss_rank",
    )


def sentiment_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each holding to its ticker's sentiment, defaulting to neutral when missing."""
    return advice.with_neutral_defaults(join_sentiment(spark, input_dir))


def join_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each holding to its ticker's forecasts. Unmatched holdings receive no advice."""
    inputs = read_inputs(spark, input_dir)
    lots = inputs.holdings.selectExpr("seq AS holding_seq", "client_id", "ticker")
    return skew_join(
        lots, inputs.forecasts.withColumnRenamed("seq", "forecast_seq"), "ticker"
    )


def hold_sell_rule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ticker's Hold or Sell signal with its underlying trend and sentiment rank."""
    signals = AdviceRun(read_inputs(spark, input_dir)).signals
    return signals.select(
        "ticker", "forecast_seq", "sentiment_seq", "trend", "ss_rank", "recommendation"
    )


def holding_horizon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the advice for holdings, priced at each request's horizon."""
    inputs = read_inputs(spark, input_dir)
    return advice.build_holding_advice(
        _load_served_requests(inputs), inputs.holdings, AdviceRun(inputs).signals
    )


def union_advice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the candidate and holding advice, before tickers without a quote are dropped."""
    inputs = read_inputs(spark, input_dir)
    run = AdviceRun(inputs)
    return advice.build_all_advice(
        run.served, inputs.candidates, inputs.holdings, run.signals
    )


def join_quotes(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join each advice row to its ticker's latest market price at ``as_of``."""
    inputs = read_inputs(spark, input_dir)
    latest_prices = quotes.latest_prices(
        quotes.filter_as_of(inputs.market_quotes, as_of)
    )
    priced_advice = skew_join(union_advice(spark, input_dir), latest_prices, "ticker")
    return priced_advice.select(*advice.ADVICE_COLUMNS, "market_price")


def buy_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the buys that each served request's amount is allocated across."""
    served_requests = _load_served_requests(read_inputs(spark, input_dir))
    return served_requests.selectExpr(
        "request_id", "client_id", "buy_rows AS buy_count"
    )


def equal_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the amount allocated per buy for each served request."""
    allocations = portfolio.with_equal_allocation(
        _load_served_requests(read_inputs(spark, input_dir))
    )
    return allocations.selectExpr(
        "request_id", "amount", "buy_rows AS buy_count", "per_stock"
    )


def lookup_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the forecast prices used to value each buy."""
    return _load_priced_buys(spark, input_dir).select(
        *_BUY, "day_0", *rules.HORIZON_PRICES
    )


def units_bought(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the number of units purchased with each buy's allocation."""
    units = round_to_hundredths(rules.units_bought(F.col("per_stock"))).alias("units")
    return _load_priced_buys(spark, input_dir).select(
        *_BUY, "per_stock", "day_0", units
    )


def projected_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each buy's unrounded projected value at its request's horizon."""
    value = rules.value_at_horizon(F.col("per_stock")).alias("projected_value")
    return _load_priced_buys(spark, input_dir).select(*_BUY, "horizon_months", value)


def append_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's existing and new positions before their values are rounded."""
    return AdviceRun(read_inputs(spark, input_dir)).target_positions


def history_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each horizon's price history for all tickers, including those without advice."""
    return prices.get_history_window(read_inputs(spark, input_dir).prices)


def quote_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the date range of the quote board's closing prices at each request's submission."""
    submitted_date = utc_day("submitted_at")
    return read_inputs(spark, input_dir).requests.select(
        "request_id",
        F.date_sub(submitted_date, 1).cast("string").alias("start_date"),
        submitted_date.cast("string").alias("end_date"),
    )


def previous_close(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each ticker's first quote of the previous day, used as its quote board price."""
    return AdviceRun(read_inputs(spark, input_dir), as_of).previous_closes


def trend_color(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the quote board color for each advice row."""
    return advice.build_quote_board_entries(
        AdviceRun(read_inputs(spark, input_dir), as_of).recommendations
    )


def _load_served_requests(inputs: Inputs) -> DataFrame:
    return triage.get_served_requests(
        inputs.requests, inputs.client_profiles, inputs.candidates
    )


def _load_priced_buys(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = read_inputs(spark, input_dir)
    return portfolio.get_priced_buys(
        _load_served_requests(inputs), inputs.candidates, inputs.forecasts
    )

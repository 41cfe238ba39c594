"""Jobs that value clients' current portfolios and their target portfolios after the advice."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foliomill.functions.clock import DEFAULT_AS_OF
from foliomill.operators import advice, allocation, portfolio
from foliomill.plans.advice_run import (
    ADVICE_INPUTS,
    TARGET_INPUTS,
    TRIAGE_INPUTS,
    AdviceRun,
)
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize


def current_portfolio(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every client's current positions, valued in whole dollars.

    Lots are not aggregated. Lots of unknown clients are dropped, and lots of a client with two
    profile rows appear twice.
    """
    run = AdviceRun(read_inputs(spark, input_dir))
    return Outputs(spark, output_dir).publish(
        "current_portfolio", run.current_portfolio
    )


def current_aum(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every client's assets under management (AUM).

    A client's AUM is the sum of its market values in ``current_portfolio``, ignoring nulls.
    """
    run = AdviceRun(read_inputs(spark, input_dir))
    return Outputs(spark, output_dir).publish("current_aum", run.current_aum)


def value_by_ticker(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each client's lots by ticker.

    The values feed the portfolio bar chart and sum to ``current_aum``.
    """
    inputs = read_inputs(spark, input_dir)
    return portfolio.compute_value_by_ticker(inputs.client_profiles, inputs.holdings)


def target_portfolio(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each request's positions after allocating its amount equally across its buys.

    Existing lots keep their current value. New positions use the current price and the projected
    value at the horizon.
    """
    run = AdviceRun(read_inputs(spark, input_dir, check=TARGET_INPUTS))
    return Outputs(spark, output_dir).publish("target_portfolio", run.target_portfolio)


def target_aum(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each request's allocation per buy, and its AUM before and after buying.

    The totals match ``target_portfolio`` but are computed without building its position rows.
    """
    run = AdviceRun(read_inputs(spark, input_dir, check=TARGET_INPUTS))
    return Outputs(spark, output_dir).publish("target_aum", run.target_aum)


def target_value_by_ticker(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's current and target value per ticker.

    A ticker that is both held and bought has one row. Its weight is its share of the target total.
    """
    inputs = read_inputs(spark, input_dir, check=TARGET_INPUTS)
    return portfolio.compute_target_value_by_ticker(
        AdviceRun(inputs).served, inputs.holdings, inputs.candidates, inputs.forecasts
    )


def report_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the report titles and captions for each served request."""
    run = AdviceRun(read_inputs(spark, input_dir, check=TARGET_INPUTS))
    return portfolio.build_report_labels(run.totals)


def scenario_grid(spark: SparkSession, input_dir: str, amount: int = 1000) -> DataFrame:
    """Precompute every client's target AUM for each available risk class and horizon.

    Each row matches the ``target_aum`` result for a request of ``amount``. Each client's scenario
    with the highest target AUM is flagged as the best.
    """
    inputs = read_inputs(spark, input_dir)
    return portfolio.build_scenario_grid(
        inputs.client_profiles,
        inputs.holdings,
        inputs.candidates,
        inputs.forecasts,
        amount,
    )


def rebalanced_aum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each request's AUM if the client also follows the Sell advice and reinvests.

    The total is the sum of the retained lots, the projected value of the buys, and any cash left
    uninvested because there is nothing to buy.
    """
    inputs = read_inputs(spark, input_dir, check=TARGET_INPUTS)
    run = AdviceRun(inputs)
    sell_tickers = materialize(advice.get_sell_tickers(run.signals))
    return portfolio.compute_rebalanced_aum(
        run.served, inputs.holdings, inputs.candidates, inputs.forecasts, sell_tickers
    )


def net_order_flow(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the net order flow per ticker, assuming every client acts on its latest advice.

    Amounts are exact decimals. A large net amount indicates that the advice could move the price.
    """
    inputs = read_inputs(spark, input_dir, check=ADVICE_INPUTS)
    run = AdviceRun(inputs, as_of)
    run.prepare()
    sell_tickers = materialize(
        advice.filter_quoted(advice.get_sell_tickers(run.signals), run.quoted)
    )
    return portfolio.compute_net_order_flow(
        run.served, inputs.holdings, inputs.candidates, sell_tickers
    )


def min_variance_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each request's amount across its buys to minimize historical variance.

    This is the lower-risk alternative to equal allocation. Only buys with at least 50 daily returns
    are included, and the allocation is long-only.
    """
    inputs = read_inputs(spark, input_dir, check=TRIAGE_INPUTS)
    served_requests = AdviceRun(inputs).served
    return allocation.compute_min_variance_allocation(
        served_requests, inputs.candidates, inputs.prices
    )

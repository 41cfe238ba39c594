"""Jobs that analyse the firm's whole book of holdings: exposure, risk and overlap."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.functions.rules import TRADING_DAYS_PER_MONTH
from foliomill.operators import co_holding, exposure, similarity, valuation
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize


def ticker_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank tickers by firm-wide exposure.

    The cumulative share is the fraction of the book held in tickers with equal or larger exposure.
    """
    return exposure.compute_ticker_exposure(read_inputs(spark, input_dir).holdings)


def portfolio_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute concentration metrics for each client's portfolio.

    Weights are computed over positive positions only. The Herfindahl index is the sum of squared
    weights, and equals 1 for a single-ticker portfolio.
    """
    return exposure.compute_concentration(read_inputs(spark, input_dir).holdings)


def risk_suitability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each client's exposure to tickers that are too risky for their profile.

    Short positions count at absolute value. Tickers without a risk class are totalled separately.
    """
    inputs = read_inputs(spark, input_dir)
    return exposure.compute_risk_suitability(
        inputs.client_profiles, inputs.holdings, inputs.forecasts
    )


def aum_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate AUM over a cube of client risk profile, ticker risk class and trend.

    A null dimension is either a subtotal or an unknown value; ``totals_code`` distinguishes them.
    """
    inputs = read_inputs(spark, input_dir)
    return exposure.compute_aum_breakdown(
        inputs.client_profiles, inputs.holdings, inputs.forecasts
    )


def projected_aum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Value each client's current holdings at the 30-, 90- and 180-day forecast prices.

    Lots without units or without a complete forecast are counted as uncovered, and not valued.
    """
    inputs = read_inputs(spark, input_dir)
    return exposure.compute_projected_aum(inputs.holdings, inputs.forecasts)


def portfolio_value_history(
    spark: SparkSession, input_dir: str, days: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Value each client's current holdings on each of the latest ``days`` trading days.

    Prices are forward-filled. A lot is excluded on days before its ticker's first price.
    """
    inputs = read_inputs(spark, input_dir)
    return valuation.compute_value_history(inputs.holdings, inputs.prices, days)


def portfolio_value_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate one-day 95% VaR and expected shortfall per client by historical simulation.

    Each historical day's returns are applied to current positions. Value at risk is the smallest
    of the worst 5% of losses, and expected shortfall is their mean.
    """
    inputs = read_inputs(spark, input_dir)
    return valuation.compute_value_at_risk(inputs.holdings, inputs.prices)


def approx_aum_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distribution of assets under management within each risk profile.

    Each profile has one row per percentile: the 25th, 50th, 75th, 90th and 99th.
    """
    inputs = read_inputs(spark, input_dir)
    return exposure.estimate_aum_percentiles(inputs.client_profiles, inputs.holdings)


def approx_ticker_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many clients hold or are offered each ticker, and save mergeable sketches.

    ``reach`` counts distinct clients across both sets. Sketches saved by different runs can be
    merged by passing them to ``operators.exposure.estimate_ticker_reach``.
    """
    inputs = read_inputs(spark, input_dir)
    sketches = exposure.reach_sketches(inputs.holdings, inputs.candidates)
    return exposure.estimate_ticker_reach(
        Outputs(spark, output_dir).publish("reach_sketches", sketches)
    )


def co_held_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ticker pairs with at least five common holders, and their Jaccard similarity and lift.

    A lift above 1 means that more clients hold both than expected by chance.
    """
    return co_holding.find_co_held_pairs(_load_held_tickers(spark, input_dir))


def co_holding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of co-held tickers, within which a sell-off could spread.

    Two tickers share an edge if they have at least five common holders and a Jaccard similarity
    of at least 15%. A ticker with no edges forms its own component.
    """
    return co_holding.find_co_holding_components(_load_held_tickers(spark, input_dir))


def approx_similar_portfolios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of clients with similar ticker sets, who could share a model portfolio.

    Both clients must hold at least five tickers, with a Jaccard similarity of at least 80%. The
    search has no false negatives.
    """
    return similarity.find_similar_portfolios(_load_held_tickers(spark, input_dir))


def _load_held_tickers(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        co_holding.get_held_tickers(read_inputs(spark, input_dir).holdings)
    )

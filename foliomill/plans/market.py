"""Market data jobs for the intraday quote feed and the daily price series."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import semi_join
from foliomill.functions.clock import DEFAULT_AS_OF, yesterday_and_today
from foliomill.operators import correlation, prices, quotes
from foliomill.sources.inputs import Inputs, read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize


def quote_snapshot(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the current adjusted price of every held or candidate ticker.

    Uses the ticker's latest quote up to ``as_of``. The price is null if that quote has none.
    """
    inputs = read_inputs(spark, input_dir)
    latest_prices = quotes.latest_prices(
        quotes.filter_as_of(inputs.market_quotes, as_of)
    )
    return semi_join(
        latest_prices, _get_held_or_candidate_tickers(inputs), "ticker"
    ).drop("quote_seq")


def quote_range(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the closes of held or candidate tickers from yesterday up to today (exclusive).

    Resent quotes are deduplicated, and quotes without a price are kept.
    """
    inputs = read_inputs(spark, input_dir)
    yesterday, today = yesterday_and_today(as_of)
    closes = quotes.get_closes_for_day(inputs.market_quotes, yesterday).distinct()
    return semi_join(
        closes, _get_held_or_candidate_tickers(inputs), "ticker"
    ).withColumns(
        {
            "start_date": F.lit(yesterday.isoformat()),
            "end_date": F.lit(today.isoformat()),
        }
    )


def daily_quote_bars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Aggregate the quote feed into a table of daily OHLC bars, partitioned by date.

    If ``day`` is set, only that day's quotes are read and its partition is overwritten.
    ``day_change`` is then recomputed for each ticker's next bar. The first run is always a full
    build.
    """
    market_quotes = read_inputs(spark, input_dir).market_quotes
    table = Outputs(spark, output_dir).table(
        "daily_quote_bars", partition_by="quote_date"
    )
    if day is None or not table.exists():
        table.replace(quotes.with_day_change(quotes.daily_bars(market_quotes)))
    else:
        other_bars = table.read().where(F.col("quote_date") != day)
        rebuilt_bars = quotes.daily_bars(quotes.get_closes_for_day(market_quotes, day))
        all_bars = other_bars.withColumnRenamed(
            "day_change", "stored_change"
        ).unionByName(rebuilt_bars, True)
        bars = materialize(
            quotes.with_day_change(all_bars).where(F.col("quote_date") >= day)
        )
        affected_dates = {
            day,
            *table.partitions_of(
                bars.where("day_change IS DISTINCT FROM stored_change")
            ),
        }
        table.replace(
            bars.where(F.col("quote_date").isin(*affected_dates)).drop("stored_change"),
            affected_dates,
        )
    return table.read()


def quote_feed_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate, invalid and late-arriving quotes per ticker and day to monitor the feed.

    A day's maximum lag indicates how long its aggregates can keep changing.
    """
    return quotes.compute_feed_health(read_inputs(spark, input_dir).market_quotes)


def quote_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find quotes priced at more than twice or less than half of the ticker's daily median.

    These are almost always decimal point errors, and should not appear on a client's dashboard.
    """
    return quotes.find_outliers(read_inputs(spark, input_dir).market_quotes)


def approx_price_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each ticker's typical trading range from the full quote feed.

    Returns the approximate 5th, 50th and 95th percentiles of its closes, each an observed price.
    """
    return quotes.compute_price_bands(read_inputs(spark, input_dir).market_quotes)


def forecast_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each ticker's daily price forecasts against actual market closes.

    Errors are relative to the last valid quote of each day, and are positive when the forecast
    was too high.
    """
    inputs = read_inputs(spark, input_dir)
    forecast_series = prices.build_price_series(inputs.forecast_prices)
    return quotes.compute_forecast_accuracy(forecast_series, inputs.market_quotes)


def forecast_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the forecast prices for each horizon: the first 31 days, the first 91, or all days."""
    return prices.get_forecast_window(read_inputs(spark, input_dir).forecast_prices)


def ticker_series(
    spark: SparkSession, input_dir: str, ticker: str = "XJQN.B"
) -> DataFrame:
    """Return the actual and forecast prices for one ticker."""
    inputs = read_inputs(spark, input_dir)
    return prices.get_ticker_series(inputs.prices, inputs.forecast_prices, ticker)


def filled_price_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align every ticker to the shared trading calendar, forward-filling its last valid price.

    ``stale_days`` counts the trading days since that price. Dates before a ticker's first price
    are not backfilled.
    """
    history = read_inputs(spark, input_dir).prices
    return prices.forward_fill_prices(
        prices.build_price_series(history), prices.Calendar(history)
    ).drop("day_no")


def price_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily returns and moving averages over each ticker's full history.

    Windows are measured in rows per ticker rather than days. The simple moving averages are null
    until their 25-row or 50-row window is full.
    """
    return prices.compute_indicators(
        prices.build_price_series(read_inputs(spark, input_dir).prices)
    )


def split_adjusted_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect stock splits and back-adjust earlier prices so that splits do not appear as crashes.

    A price jump that matches no common split ratio is flagged as doubtful and left unadjusted.
    """
    return prices.adjust_for_splits(
        prices.build_price_series(read_inputs(spark, input_dir).prices)
    )


def ticker_risk_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute volatility, maximum drawdown and beta per ticker, for validating risk classes.

    Volatility is annualized over 252 trading days. The market benchmark is the equal-weighted
    mean of all tickers.
    """
    return prices.compute_risk_metrics(
        prices.build_price_series(read_inputs(spark, input_dir).prices)
    )


def fit_price_trends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a growth trend to each ticker's history and publish the resulting forecasts.

    The output has the columns of the supplied forecasts, so it can be used to cross-check them.
    A ticker needs at least 25 prices.
    """
    trends = prices.fit_trends(
        prices.build_price_series(read_inputs(spark, input_dir).prices)
    )
    return Outputs(spark, output_dir).publish("fitted_forecasts", trends)


def backtest_trend_advice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a walk-forward backtest of each day's trend forecasts against realized prices.

    Each row is an equal-weighted portfolio of all tickers with a trend on that day, held for one
    horizon. Trends are fitted only on prices up to that day, and the outcome uses the last price
    on or before the end of the horizon.
    """
    history = read_inputs(spark, input_dir).prices
    last_date = history.agg(F.max("price_date")).scalar()
    return prices.backtest_trends(prices.build_price_series(history), last_date)


def approx_correlated_tickers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs, which add little diversification when held together.

    Every returned pair has an exact daily return correlation of at least 0.8. The search is
    approximate and is expected to miss up to one in 200 qualifying pairs.
    """
    return correlation.find_correlated_tickers(read_inputs(spark, input_dir).prices)


def _get_held_or_candidate_tickers(inputs: Inputs) -> DataFrame:
    tickers = inputs.holdings.select("ticker").union(inputs.candidates.select("ticker"))
    return materialize(tickers.distinct())

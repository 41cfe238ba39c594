"""Daily price series: cleaning, chart windows, indicators, risk metrics and trends.

``build_price_series`` deduplicates to one row per ticker and day. After that, a ticker's row count
is bounded by the number of dates rather than data volume, so per-ticker windows and arrays are safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, drop_null_keys
from foliomill.distributed.vectors import dense_vector, integer_array, sparse_vector
from foliomill.functions.numbers import zero_if_null, relative_change
from foliomill.functions.rules import HORIZON_PRICES, HORIZONS
from foliomill.storage.workspace import materialize

TRADING_DAYS_PER_YEAR = 252
SHORT_AVERAGE, LONG_AVERAGE = 25, 50
MIN_PRICES_FOR_TREND = 25
# A trend is flat if the fitted price is within this fraction of the last price.
FLAT_TOLERANCE = 1e-6
# A change by at least this factor between consecutive prices is a jump, and possibly a split.
MIN_SPLIT_FACTOR = 1.4
# Split detection tolerance: a multiple of the median daily move, plus a fraction for rounding.
USUAL_MOVES_ON_A_SPLIT = 4
ROUNDING_ON_A_SPLIT = 0.005

# Rows after which the EMA restarts its running sum. Powers of the decay over this many rows fit in
# a double, and become so small that only the previous block needs to be carried over.
_EMA_BLOCK_SIZE = 2048
# Maximum rows per ticker and day that count as few duplicates: overall, and for any one ticker.
_FEW_ROWS_PER_DAY = 1.2
_FEW_ROWS_PER_DAY_OF_A_TICKER = 10


class Calendar:
    """The distinct dates of a whole price table, indexed from 0 as ``day_no``.

    It is small enough to collect and to broadcast: a century of days takes 150 kB.
    """

    def __init__(self, prices: DataFrame):
        days = (
            drop_null_keys(prices, "price_date")
            .select(F.unix_date("price_date"))
            .distinct()
        )
        self._spark = prices.sparkSession
        self._days = sorted(row[0] for row in days.collect())

    def __len__(self) -> int:
        return len(self._days)

    def date_of(self, day_no: Column | int) -> Column:
        """Return the date at index ``day_no``, or null if it is out of range."""
        return F.date_from_unix_date(F.get(integer_array(self._days), day_no))

    def first_of_latest(self, count: int | None) -> int:
        """Return the first index of the latest ``count`` dates (all dates if None)."""
        return 0 if count is None else max(len(self) - count, 0)

    def last_of_earliest(self, count: int | None) -> int:
        """Return the last index of the earliest ``count`` dates (all dates if None)."""
        return len(self._days[:count]) - 1

    def with_day_no(self, df: DataFrame) -> DataFrame:
        """Join to the calendar on ``price_date`` to add ``day_no``."""
        day_no = F.col("id").cast("int")
        date_lookup = self._spark.range(len(self), numPartitions=1).select(
            self.date_of(day_no).alias("price_date"), day_no.alias("day_no")
        )
        return df.join(F.broadcast(date_lookup), "price_date")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("price_date")


def build_price_series(prices: DataFrame, few_duplicates: bool = False) -> DataFrame:
    """Return ``(ticker, price_date, price)`` with each day's last positive price by ``seq``.

    With ``few_duplicates``, rows are shuffled by ticker without partial aggregation, so a
    downstream window partitioned by ticker needs no extra shuffle.
    """
    if few_duplicates:
        next_date = F.lead("price_date").over(
            ticker_date_window().orderBy("price_date", "seq")
        )
        is_last = ~next_date.eqNullSafe(F.col("price_date"))
        latest = (
            _filter_valid_prices(prices).withColumn("is_last", is_last).where("is_last")
        )
        return latest.select(
            "ticker", "price_date", F.expr("IF(seq IS NULL, NULL, price) AS price")
        )
    last_price = F.max_by("price", "seq").alias("price")
    return _filter_valid_prices(prices).groupBy("ticker", "price_date").agg(last_price)


def _filter_valid_prices(prices: DataFrame) -> DataFrame:
    return prices.where("price_date IS NOT NULL AND price > 0")


def with_returns(series: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the ticker's previous price, regardless of date gaps."""
    prev_price = F.lag("price").over(ticker_date_window())
    return series.withColumn("daily_return", relative_change("price", prev_price))


def get_history_window(prices: DataFrame) -> DataFrame:
    """Return each horizon's historical chart rows, using the latest dates of the whole table."""
    return _explode_by_horizon(prices, _history_window_predicates(Calendar(prices)))


def _history_window_predicates(calendar: Calendar) -> dict[int, Column]:
    starts = {h.months: calendar.first_of_latest(h.history_days) for h in HORIZONS}
    return {
        months: F.col("price_date") >= calendar.date_of(n)
        for months, n in starts.items()
    }


def get_forecast_window(forecast_prices: DataFrame) -> DataFrame:
    """Return each horizon's forecast rows, using the earliest dates of the whole table."""
    calendar = Calendar(forecast_prices)
    ends = {h.months: calendar.last_of_earliest(h.forecast_days) for h in HORIZONS}
    predicates = {
        months: F.col("price_date") <= calendar.date_of(n) for months, n in ends.items()
    }
    return _explode_by_horizon(forecast_prices, predicates)


def _explode_by_horizon(prices: DataFrame, predicates: dict[int, Column]) -> DataFrame:
    horizons = F.array(
        *(F.when(predicate, months) for months, predicate in predicates.items())
    )
    exploded = prices.select(F.explode(horizons).alias("horizon_months"), "*")
    return exploded.where(F.isnotnull("horizon_months"))


def price_history(
    advised: DataFrame, prices: DataFrame, forecast_prices: DataFrame
) -> DataFrame:
    """Return the chart rows for each ``advised`` horizon and ticker that has a forecast series."""
    horizons = advised.groupBy("ticker").agg(
        F.collect_set("horizon_months").alias("horizons")
    )
    charts = materialize(
        horizons.join(forecast_prices.select("ticker").distinct(), "ticker")
    )
    predicates = {
        months: F.array_contains("horizons", months) & in_window
        for months, in_window in _history_window_predicates(Calendar(prices)).items()
    }
    chart_rows = _explode_by_horizon(skew_join(prices, charts, "ticker"), predicates)
    return chart_rows.select("horizon_months", *prices.columns)


def forward_fill_prices(
    series: DataFrame, calendar: Calendar, from_day_no: int = 0
) -> DataFrame:
    """Forward-fill each series over every date in ``calendar``, starting at its first price."""
    next_day_no = F.lead("day_no", default=len(calendar)).over(ticker_date_window())
    fill_ranges = calendar.with_day_no(series).select(
        "ticker",
        "price",
        F.col("price_date").alias("source_date"),
        F.col("day_no").alias("source_no"),
        F.greatest("day_no", F.lit(from_day_no)).alias("first_no"),
        (next_day_no - 1).alias("last_no"),
    )
    filled = fill_ranges.where("first_no <= last_no").withColumn(
        "day_no", F.explode(F.sequence("first_no", "last_no"))
    )
    return filled.select(
        "ticker",
        calendar.date_of(F.col("day_no")).alias("price_date"),
        "price",
        "source_date",
        (F.col("day_no") - F.col("source_no")).alias("stale_days"),
        "day_no",
    )


def build_return_vectors(prices: DataFrame) -> tuple[DataFrame, int]:
    """Return per-ticker ``return_count``, ``return_sum`` and ``returns``, plus the vector length.

    ``returns`` has an element for each date on which any ticker has a return, 0 where this ticker
    has none.
    """
    valid = _filter_valid_prices(prices)
    first_date = F.min("price_date").alias("first_date")
    stats = materialize(
        valid.groupBy("ticker").agg(first_date, F.count("*").alias("n_rows"))
    )
    calendar = Calendar(
        skew_join(valid, stats, "ticker").where("price_date > first_date")
    )
    series = build_price_series(
        prices, _has_few_duplicates(valid, stats, len(calendar) + 1)
    )
    returns = drop_null_keys(with_returns(series), "daily_return")
    vectors = (
        calendar.with_day_no(returns)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_count"),
            F.sum("daily_return").alias("return_sum"),
            sparse_vector("day_no", "daily_return").alias("returns"),
        )
    )
    return vectors.withColumn(
        "returns", dense_vector("returns", len(calendar), 0.0)
    ), len(calendar)


def _has_few_duplicates(
    valid_prices: DataFrame, ticker_stats: DataFrame, n_days: int
) -> bool:
    """Check whether deduplicating by day would drop few rows, given each ticker's ``n_rows``."""
    if not ticker_stats.where(
        F.col("n_rows") > _FEW_ROWS_PER_DAY_OF_A_TICKER * n_days
    ).isEmpty():
        return False
    approx_distinct = F.approx_count_distinct(F.xxhash64("ticker", "price_date"))
    n_rows, n_distinct = valid_prices.agg(F.count("*"), approx_distinct).first()
    return n_rows <= _FEW_ROWS_PER_DAY * n_distinct


def compute_indicators(series: DataFrame) -> DataFrame:
    """Compute daily returns, two simple moving averages and an exponential moving average (EMA)."""
    row_index = F.row_number().over(ticker_date_window()) - 1

    def moving_average(length: int) -> Column:
        mean = (
            F.sum("price").over(ticker_date_window().rowsBetween(1 - length, 0))
            / length
        )
        return F.when(row_index >= length - 1, mean)

    averages = {
        f"avg_{length}": moving_average(length)
        for length in (SHORT_AVERAGE, LONG_AVERAGE)
    }
    averaged = with_returns(series).withColumns({"entry_no": row_index, **averages})
    return _with_ema(averaged, SHORT_AVERAGE).select(
        "ticker",
        "price_date",
        "price",
        "daily_return",
        *averages,
        f"ema_{SHORT_AVERAGE}",
    )


def _with_ema(series: DataFrame, span: int) -> DataFrame:
    """Add the EMA by unrolling ``ema = alpha * price + decay * previous ema`` into a running sum.

    With the price at block offset ``i`` divided by ``decay ** i``, the EMA at offset ``n`` is the
    running sum times ``decay ** n``, plus the decayed EMA from the end of the previous block.
    """
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    offset = F.col("entry_no") % _EMA_BLOCK_SIZE
    decay_factor = F.pow(F.lit(decay), offset)
    term = (
        F.when(F.col("entry_no") == 0, 1.0).otherwise(alpha)
        * F.col("price")
        / decay_factor
    )
    block = Window.partitionBy("ticker", F.col("entry_no") - offset).orderBy(
        "price_date"
    )
    block_ema = (
        F.sum(term).over(block.rowsBetween(Window.unboundedPreceding, 0)) * decay_factor
    )
    block_end_ema = F.when(offset == _EMA_BLOCK_SIZE - 1, F.col("own"))
    preceding_rows = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    prev_block_ema = zero_if_null(
        F.last(block_end_ema, ignorenulls=True).over(preceding_rows)
    )
    ema = F.col("own") + prev_block_ema * decay * decay_factor
    return series.withColumn("own", block_ema).withColumn(f"ema_{span}", ema)


def adjust_for_splits(series: DataFrame) -> DataFrame:
    """Detect stock splits, adding the ``split_ratio`` on split days and split-adjusted prices.

    A jump is a split or reverse split if its factor is close to 1.5, 2.5 or an integer. The
    tolerance is a few times the ticker's median move, capped at a quarter of the step between such
    factors. Any other jump is flagged ``is_doubtful`` and causes no adjustment.
    """
    price_ratio = F.lag("price").over(ticker_date_window()) / F.col("price")
    jump, move = F.col("jump"), F.ln("jump")
    median_move = F.median(F.when(jump < MIN_SPLIT_FACTOR, move)).over(
        Window.partitionBy("ticker")
    )
    step = F.when(jump < 3, 0.5).otherwise(1.0)
    factor = F.rint(jump / step) * step
    tolerance = factor * (
        USUAL_MOVES_ON_A_SPLIT * zero_if_null(median_move) + ROUNDING_ON_A_SPLIT
    )
    is_split = (jump >= MIN_SPLIT_FACTOR) & (
        F.abs(jump - factor) <= F.least(tolerance, step / 4)
    )
    split_ratio = F.when(
        is_split, F.when(F.col("fall") > 1, factor).otherwise(1 / factor)
    )
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("price_date"))
    later_rows = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    adjustment_factor = F.coalesce(
        F.product("split_ratio").over(later_rows), F.lit(1.0)
    )
    jumps = series.withColumns(
        {
            "fall": price_ratio,
            "jump": F.greatest(price_ratio, F.try_divide(F.lit(1), price_ratio)),
        }
    )
    return jumps.withColumn("split_ratio", split_ratio).select(
        *series.columns,
        "split_ratio",
        ((zero_if_null(jump) >= MIN_SPLIT_FACTOR) & F.isnull("split_ratio")).alias(
            "is_doubtful"
        ),
        F.try_divide("price", adjustment_factor).alias("adjusted_price"),
    )


def compute_risk_metrics(series: DataFrame) -> DataFrame:
    """Compute per-ticker annualized volatility, max drawdown and beta to the all-ticker mean."""
    peak = F.max("price").over(
        ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    drawdown = (1 - F.col("price") / peak).alias("drawdown")
    returns = materialize(
        with_returns(series).select("ticker", "price_date", "daily_return", drawdown)
    )
    # One row per date, so small enough to broadcast.
    market = returns.groupBy("price_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    paired_market = F.when(F.isnotnull("daily_return"), F.col("market_return"))
    beta = F.try_divide(
        F.covar_samp("daily_return", paired_market), F.var_samp(paired_market)
    )
    return (
        returns.join(F.broadcast(market), "price_date")
        .groupBy("ticker")
        .agg(
            F.count("daily_return").alias("return_count"),
            (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
            beta.alias("beta"),
        )
    )


def fit_trends(series: DataFrame) -> DataFrame:
    """Forecast each ticker from a least-squares regression of log price on calendar day."""
    day = F.unix_date("price_date")
    log_price = F.ln("price")
    fits = series.groupBy("ticker").agg(
        F.count("*").alias("price_count"),
        F.max("price_date").alias("base_date"),
        F.max_by("price", "price_date").alias("day_0"),
        F.avg(log_price).alias("mean_level"),
        F.regr_slope(log_price, day).alias("slope"),
        (F.max(day) - F.avg(day)).alias("base_offset"),
    )
    return _extrapolate_trends(fits).select(
        "ticker", "price_count", "base_date", "day_0", *HORIZON_PRICES, "trend_180"
    )


def _extrapolate_trends(fits: DataFrame) -> DataFrame:
    """Keep fits with enough prices, adding each horizon's forecast and the trend direction."""

    def predict_price(days: int) -> Column:
        return F.exp(
            F.col("mean_level") + F.col("slope") * (F.col("base_offset") + days)
        )

    change = relative_change("day_180", "day_0")
    trend = (
        F.when(F.abs(change) <= FLAT_TOLERANCE, "Flat")
        .when(change > 0, "Up")
        .otherwise("Down")
    )
    return (
        fits.where(F.col("price_count") >= MIN_PRICES_FOR_TREND)
        .withColumns(
            {horizon.price_column: predict_price(horizon.days) for horizon in HORIZONS}
        )
        .withColumn("trend_180", trend)
    )


def backtest_trends(series: DataFrame, last_date: Column) -> DataFrame:
    """Compare predicted and actual growth per decision date, horizon and trend.

    Each fit uses running aggregates up to its decision date, so a ticker's history is backtested in
    one pass. Horizons that end after ``last_date`` have no outcome yet and are excluded.
    """
    day, log_price = F.col("day"), F.ln("price")

    def window_until(days_ahead: int) -> WindowSpec:
        window = Window.partitionBy("ticker").orderBy("day")
        return window.rangeBetween(Window.unboundedPreceding, days_ahead)

    fits = series.withColumn("day", F.unix_date("price_date")).select(
        F.col("price_date").alias("decision_date"),
        F.col("price").alias("day_0"),
        F.count("*").over(window_until(0)).alias("price_count"),
        F.avg(log_price).over(window_until(0)).alias("mean_level"),
        F.regr_slope(log_price, day).over(window_until(0)).alias("slope"),
        (day - F.avg(day).over(window_until(0))).alias("base_offset"),
        *(
            F.last("price").over(window_until(h.days)).alias(f"actual_{h.days}")
            for h in HORIZONS
        ),
    )
    outcomes = (
        f"{h.months}, {h.days}, {h.price_column}, actual_{h.days}" for h in HORIZONS
    )
    decisions = _extrapolate_trends(fits).selectExpr(
        "decision_date",
        "day_0",
        "trend_180 AS trend",
        f"stack({len(HORIZONS)}, {', '.join(outcomes)})"
        " AS (horizon_months, days, predicted, actual)",
    )
    return (
        decisions.where(F.date_add("decision_date", "days") <= last_date)
        .groupBy("decision_date", "horizon_months", "trend")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(F.col("actual") > F.col("day_0")).alias("risen_count"),
            F.avg(F.col("predicted") / F.col("day_0")).alias("predicted_growth"),
            F.avg(F.col("actual") / F.col("day_0")).alias("actual_growth"),
        )
    )


def get_ticker_series(
    prices: DataFrame, forecast_prices: DataFrame, ticker: str
) -> DataFrame:
    """Union one ticker's 'Actual' and 'Predicted' series, dropping rows with a null date."""
    actual = prices.select(F.lit("Actual").alias("series"), "*")
    predicted = forecast_prices.select(F.lit("Predicted").alias("series"), "*")
    combined = drop_null_keys(actual.unionByName(predicted), "price_date")
    return combined.where(F.col("ticker") == ticker).drop("ticker")

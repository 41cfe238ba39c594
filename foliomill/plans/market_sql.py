"""DuckDB SQL equivalents of the jobs in ``market``."""

from foliomill.plans.common_sql import (
    AS_OF,
    IS_YESTERDAY,
    RETURNS,
    SERIES,
    VALID_QUOTES,
    finite_or_null,
    is_valid_price,
    latest_quotes_sql,
    price_series_sql,
    utc_date,
)

_IS_HELD_OR_CANDIDATE = (
    "ticker IN (SELECT ticker FROM holdings UNION SELECT ticker FROM candidates)"
)

QUOTE_SNAPSHOT = f"""
SELECT ticker, quote_ts, market_price FROM {latest_quotes_sql(f"ts <= {AS_OF}")}
WHERE {_IS_HELD_OR_CANDIDATE}"""

QUOTE_RANGE = f"""
SELECT DISTINCT seq, ticker, ts, {finite_or_null("close_price")} AS close_price,
       '2024-01-29' AS start_date, '2024-01-30' AS end_date
FROM market_quotes WHERE {IS_YESTERDAY} AND {_IS_HELD_OR_CANDIDATE}"""

BAR_AGGREGATES = """
first(close_price ORDER BY ts, seq) AS open_price, max(close_price) AS high_price,
min(close_price) AS low_price, last(close_price ORDER BY ts, seq) AS close_price,
count(*) AS quote_count"""

DAILY_QUOTE_BARS = f"""
SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY quote_date) - 1
          AS day_change
FROM (SELECT ticker, quote_date, {BAR_AGGREGATES} FROM {VALID_QUOTES} GROUP BY ticker, quote_date)"""

QUOTE_FEED_HEALTH = f"""
WITH once AS (
  SELECT seq, ticker, ts, close_price, count(*) - 1 AS resent FROM market_quotes GROUP BY ALL
), lags AS (
  SELECT *, max(epoch_us(ts)) OVER (PARTITION BY ticker ORDER BY seq) - epoch_us(ts) AS behind
  FROM once
)
SELECT ticker, {utc_date("ts")} AS quote_date, count(*) AS quote_count,
       sum(resent)::BIGINT AS resent_rows,
       count(*) FILTER (NOT {is_valid_price("close_price")}) AS unusable,
       count(*) FILTER (behind > 0) AS late_quotes, max(behind) / 1e6 AS max_lag_seconds
FROM lags GROUP BY ALL"""

QUOTE_OUTLIERS = f"""
SELECT seq, ticker, ts, close_price,
       median(close_price) OVER (PARTITION BY ticker, quote_date) AS day_median
FROM {VALID_QUOTES} QUALIFY close_price > 2 * day_median OR close_price < day_median / 2"""

FORECAST_ACCURACY = f"""
SELECT ticker, count(*) AS days_compared, avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_abs_error, max(abs(miss)) AS max_abs_error
FROM (SELECT ticker, price / close_price - 1 AS miss
      FROM {price_series_sql("forecast_prices")} JOIN ({DAILY_QUOTE_BARS}) USING (ticker)
      WHERE price_date = quote_date)
GROUP BY ticker"""


def _calendar_sql(table: str, direction: str = "ASC") -> str:
    return f"""(
SELECT price_date, row_number() OVER (ORDER BY price_date {direction}) AS nth
FROM (SELECT DISTINCT price_date FROM {table} WHERE price_date IS NOT NULL))"""


def _horizon_windows_sql(
    table: str, direction: str, one_month_days: int, three_month_days: int
) -> str:
    return f"""
SELECT horizon_months, seq, ticker, price_date, {finite_or_null("price")} AS price
FROM {table} JOIN {_calendar_sql(table, direction)} USING (price_date)
JOIN (VALUES (1, {one_month_days}), (3, {three_month_days}), (6, NULL)) horizons(horizon_months, day_count)
  ON nth <= coalesce(day_count, nth)"""


HISTORY_WINDOW = _horizon_windows_sql("prices", "DESC", 25, 50)
FORECAST_WINDOW = _horizon_windows_sql("forecast_prices", "ASC", 31, 91)

TICKER_SERIES = f"""
SELECT series, seq, price_date, {finite_or_null("price")} AS price
FROM (SELECT 'Actual' AS series, * FROM prices UNION ALL SELECT 'Predicted', * FROM forecast_prices)
WHERE ticker = 'XJQN.B' AND price_date IS NOT NULL"""

FILLED_PRICE_CALENDAR = f"""
WITH own AS (SELECT * FROM {SERIES} JOIN {_calendar_sql("prices")} USING (price_date)),
grid AS (
  SELECT ticker, price_date, nth
  FROM (SELECT ticker, min(nth) AS first_nth FROM own GROUP BY ticker)
  JOIN {_calendar_sql("prices")} ON nth >= first_nth
)
SELECT grid.ticker, grid.price_date, own.price, own.price_date AS source_date,
       (grid.nth - own.nth)::INTEGER AS stale_days
FROM grid ASOF JOIN own ON grid.ticker = own.ticker AND grid.nth >= own.nth"""

PRICE_INDICATORS = f"""
SELECT ticker, price_date, price, daily_return,
       CASE WHEN len(so_far) >= 25 THEN list_avg(so_far[-25:]) END AS avg_25,
       CASE WHEN len(so_far) >= 50 THEN list_avg(so_far[-50:]) END AS avg_50,
       list_reduce(so_far, lambda ema, later: later * 2 / 26 + ema * 24 / 26) AS ema_25
FROM (SELECT *, list(price) OVER (PARTITION BY ticker ORDER BY price_date) AS so_far
      FROM {RETURNS})"""

SPLIT_ADJUSTED_PRICES = f"""
WITH jumps AS (
  SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY price_date) AS previous,
         greatest(previous / price, price / previous) AS jump, if(jump < 3, 0.5, 1)::DOUBLE AS step,
         round(jump / step) * step AS factor
  FROM {SERIES}
), splits AS (
  SELECT ticker, price_date, price,
         CASE WHEN jump >= 1.4 AND abs(jump - factor) <= least(step / 4, factor * leeway)
              THEN if(price < previous, factor, 1 / factor) END AS split_ratio,
         coalesce(jump >= 1.4, false) AND split_ratio IS NULL AS is_doubtful
  FROM jumps JOIN (
    SELECT ticker, 0.005 + 4 * coalesce(median(ln(jump)) FILTER (jump < 1.4), 0) AS leeway
    FROM jumps GROUP BY ticker) USING (ticker)
)
SELECT *, price / coalesce(product(split_ratio) OVER later, 1) AS adjusted_price FROM splits
WINDOW later AS (PARTITION BY ticker ORDER BY price_date
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""

TICKER_RISK_METRICS = f"""
SELECT ticker, count(daily_return) AS return_count,
       stddev_samp(daily_return) * sqrt(252) AS volatility, max(1 - price / peak) AS max_drawdown,
       covar_samp(daily_return, market)
         / nullif(var_samp(market) FILTER (daily_return IS NOT NULL), 0) AS beta
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY price_date) AS market,
             max(price) OVER (PARTITION BY ticker ORDER BY price_date) AS peak FROM {RETURNS})
GROUP BY ticker"""

PRICE_TRENDS = f"""
SELECT ticker, price_count, base_date, day_0, exp(height + 30 * slope) AS day_30,
       exp(height + 90 * slope) AS day_90, exp(height + 180 * slope) AS day_180,
       CASE WHEN abs(day_180 - day_0) <= 1e-6 * day_0 THEN 'Flat'
            WHEN day_180 > day_0 THEN 'Up' ELSE 'Down' END AS trend_180
FROM (SELECT ticker, base_date, count(*) AS price_count, arg_max(price, price_date) AS day_0,
             regr_slope(ln(price), price_date - base_date) AS slope,
             regr_intercept(ln(price), price_date - base_date) AS height
      FROM (SELECT *, max(price_date) OVER (PARTITION BY ticker) AS base_date FROM {SERIES})
      GROUP BY ALL HAVING count(*) >= 25)"""

TREND_BACKTEST = f"""
WITH lines AS (
  SELECT ticker, now.price_date AS decision_date, now.price AS day_0,
         regr_slope(ln(past.price), past.price_date - now.price_date) AS slope,
         regr_intercept(ln(past.price), past.price_date - now.price_date) AS height
  FROM {SERIES} now JOIN {SERIES} past USING (ticker) WHERE past.price_date <= now.price_date
  GROUP BY ALL HAVING count(*) >= 25
), decisions AS (
  SELECT *, decision_date + span AS end_date, exp(height + 180 * slope) AS day_180
  FROM lines, (VALUES (1, 30), (3, 90), (6, 180)) horizons(horizon_months, span)
  WHERE end_date <= (SELECT max(price_date) FROM prices)
)
SELECT decision_date, horizon_months,
       CASE WHEN abs(day_180 - day_0) <= 1e-6 * day_0 THEN 'Flat'
            WHEN day_180 > day_0 THEN 'Up' ELSE 'Down' END AS trend,
       count(*) AS ticker_count, count(*) FILTER (price > day_0) AS risen_count,
       avg(exp(height + span * slope) / day_0) AS predicted_growth,
       avg(price / day_0) AS actual_growth
FROM decisions d ASOF JOIN {SERIES} s ON s.ticker = d.ticker AND end_date >= price_date
GROUP BY ALL"""

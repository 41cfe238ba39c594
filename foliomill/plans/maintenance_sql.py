"""DuckDB SQL equivalents of the jobs in ``maintenance``."""

from foliomill.plans.advice_sql import RECOMMENDATIONS, REQUEST_TOTALS
from foliomill.plans.common_sql import (
    AS_OF,
    FIRST_FORECASTS,
    FIRST_SENTIMENT,
    SERIES,
    finite_or_null,
    hold_or_sell,
    is_valid_price,
    latest_quotes_sql,
)
from foliomill.plans.loading_sql import (
    DELIVERED_CANDIDATES,
    DELIVERED_FORECAST_PRICES,
    DELIVERED_FORECASTS,
    DELIVERED_PRICES,
    DELIVERED_SENTIMENT,
)

_HORIZON_PRICES = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in ("day_30", "day_90", "day_180")
)


def _latest_per_ticker_sql(source_sql: str) -> str:
    return f"""(
SELECT * FROM ({source_sql}) WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_name DESC, line_no) = 1)"""


MERGED_PRICES = f"""
SELECT ticker, price_date, coalesce(d.price, s.price) AS price, file_name AS source_file
FROM {SERIES} s FULL JOIN (
  SELECT * FROM ({DELIVERED_PRICES}) WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, price_date
                             ORDER BY file_name DESC, line_no DESC) = 1
) d USING (ticker, price_date)"""

MERGED_FORECASTS = f"""
WITH earlier AS (
  SELECT ticker, {finite_or_null("day_0")} AS day_0, {_HORIZON_PRICES}, trend_180, risk_class
  FROM {FIRST_FORECASTS}
), delivered AS {_latest_per_ticker_sql(DELIVERED_FORECASTS)},
changed AS (SELECT * EXCLUDE (file_name, line_no) FROM delivered EXCEPT SELECT * FROM earlier)
SELECT * EXCLUDE (file_name, line_no), file_name AS source_file,
       CASE WHEN ticker NOT IN (SELECT ticker FROM earlier) THEN 'inserted'
            WHEN ticker IN (SELECT ticker FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM delivered
UNION ALL SELECT *, NULL, 'unchanged' FROM earlier ANTI JOIN delivered USING (ticker)"""

CANDIDATE_LISTS = f"""
WITH delivered AS (
  SELECT * EXCLUDE (file_name, line_no), regexp_extract(file_name, '(.*)/', 1) AS delivery
  FROM ({DELIVERED_CANDIDATES}) WHERE client_id IS NOT NULL
)
SELECT * FROM delivered QUALIFY delivery = max(delivery) OVER (PARTITION BY client_id)
UNION ALL
SELECT client_id, ticker, trend_180, {_HORIZON_PRICES}, risk_class, sentiment, buy_flag, NULL
FROM candidates ANTI JOIN delivered USING (client_id) WHERE client_id IS NOT NULL"""

REVALUED_HOLDINGS = f"""
SELECT seq, client_id, h.ticker, {finite_or_null("units")} AS units,
       {finite_or_null("coalesce(market_price, unit_price)")} AS unit_price,
       {finite_or_null("coalesce(units * market_price, market_value)")} AS market_value,
       quote_ts AS priced_at
FROM holdings h LEFT JOIN {latest_quotes_sql(f"ts <= {AS_OF} AND {is_valid_price('adj_close')}")} q
  ON q.ticker = h.ticker AND isfinite(units)"""

_SIGNAL = hold_or_sell("trend_180", "coalesce(ss_rank, 2)")

CHANGED_SIGNALS = f"""
WITH new_forecasts AS {_latest_per_ticker_sql(DELIVERED_FORECASTS)},
new_sentiment AS {_latest_per_ticker_sql(DELIVERED_SENTIMENT)},
trends AS (
  SELECT ticker, trend_180 FROM new_forecasts UNION ALL
  SELECT ticker, trend_180 FROM {FIRST_FORECASTS} ANTI JOIN new_forecasts USING (ticker)
), ranks AS (
  SELECT ticker, ss_rank FROM new_sentiment UNION ALL
  SELECT ticker, ss_rank FROM {FIRST_SENTIMENT} ANTI JOIN new_sentiment USING (ticker)
)
SELECT seq AS holding_seq, client_id, ticker, old_signal, new_signal
FROM holdings
LEFT JOIN (SELECT ticker, {_SIGNAL} AS old_signal
           FROM {FIRST_FORECASTS} LEFT JOIN {FIRST_SENTIMENT} USING (ticker)) USING (ticker)
LEFT JOIN (SELECT ticker, {_SIGNAL} AS new_signal
           FROM trends LEFT JOIN ranks USING (ticker)) USING (ticker)
WHERE old_signal IS DISTINCT FROM new_signal"""

ADVICE_AFTER_DELIVERIES = f"""
WITH merged_candidates AS ({CANDIDATE_LISTS}), merged_forecasts AS ({MERGED_FORECASTS}),
new_sentiment AS {_latest_per_ticker_sql(DELIVERED_SENTIMENT)},
merged_sentiment AS (
  SELECT ticker, sentiment, ss_rank FROM new_sentiment UNION ALL
  SELECT ticker, sentiment, ss_rank FROM {FIRST_SENTIMENT} ANTI JOIN new_sentiment USING (ticker)
), advice AS (
  WITH candidates AS (SELECT *, 0 AS seq FROM merged_candidates),
       forecasts AS (SELECT *, 0 AS seq FROM merged_forecasts),
       sentiment AS (SELECT *, 0 AS seq FROM merged_sentiment)
  SELECT a.* EXCLUDE (source_seq), target_aum
  FROM ({RECOMMENDATIONS}) a JOIN ({REQUEST_TOTALS}) USING (request_id)
), predicted AS (
  SELECT ticker FROM forecast_prices UNION SELECT ticker FROM ({DELIVERED_FORECAST_PRICES})
), latest AS (
  SELECT ticker, arg_max(price, price_date) AS last_price FROM ({MERGED_PRICES}) GROUP BY ticker
)
SELECT a.*, last_price, p.ticker IS NOT NULL AS has_forecast
FROM advice a LEFT JOIN latest USING (ticker) LEFT JOIN predicted p ON p.ticker = a.ticker"""

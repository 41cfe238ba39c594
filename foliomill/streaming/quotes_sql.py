"""DuckDB reference queries for the ``quotes`` jobs' output after consuming the full stream."""

from foliomill.plans.advice_sql import BOARD_ENTRIES
from foliomill.plans.common_sql import (
    FIRST_CLOSES,
    FIRST_FORECASTS,
    VALID_QUOTES,
    finite_or_null,
    round_to_hundredths,
    is_valid_price,
    latest_quotes_sql,
    utc_date,
)
from foliomill.plans.market_sql import BAR_AGGREGATES

LATEST_PRICES = f"SELECT * FROM {latest_quotes_sql('true')}"

DAILY_QUOTE_BOARD = f"""
SELECT request_id, client_id, ticker, quote_date, trend, color,
       {round_to_hundredths("close_price")} AS close_price
FROM ({BOARD_ENTRIES}) JOIN {FIRST_CLOSES} USING (ticker)"""

QUOTE_ARCHIVE = f"""
SELECT DISTINCT seq, ticker, ts, {utc_date("ts")} AS quote_date,
       CASE WHEN {is_valid_price("close_price")} THEN close_price END AS close_price,
       CASE WHEN {is_valid_price("adj_close")} THEN adj_close END AS adj_close
FROM market_quotes WHERE {is_valid_price("close_price")} OR {is_valid_price("adj_close")}"""

FIVE_MINUTE_BARS = f"""
SELECT ticker, to_timestamp(floor(epoch(ts) / 300) * 300) AS bar_start, {BAR_AGGREGATES}
FROM {VALID_QUOTES} GROUP BY ticker, bar_start"""

QUOTE_SESSIONS = f"""
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS quote_count
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY ticker ORDER BY ts) AS spell
      FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ticker ORDER BY ts))
                      AS pause FROM {VALID_QUOTES}))
GROUP BY ticker, spell"""

LIVE_AUM = f"""
SELECT client_id, count(market_price) AS live_lots, count(*) - count(market_price) AS stale_lots,
       sum(coalesce(units * market_price, {finite_or_null("market_value")}, 0)) AS live_aum
FROM holdings h LEFT JOIN {latest_quotes_sql(is_valid_price("adj_close"))} q
  ON q.ticker = h.ticker AND isfinite(units)
WHERE client_id IS NOT NULL GROUP BY client_id"""

TARGET_ALERTS = f"""
SELECT ticker, if(day_30 > day_0, 'Up', 'Down') AS direction, day_30 AS target_price,
       q.seq AS quote_seq, ts AS reached_at, close_price
FROM {FIRST_FORECASTS} JOIN {VALID_QUOTES} q USING (ticker)
WHERE {is_valid_price("day_0")} AND {is_valid_price("day_30")}
  AND (day_30 > day_0 AND close_price >= day_30 OR day_30 < day_0 AND close_price <= day_30)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts, q.seq) = 1"""

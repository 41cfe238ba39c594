"""DuckDB reference queries for the jobs in ``book``."""

from foliomill.plans.common_sql import (
    FIRST_FORECASTS,
    FIRST_PROFILES,
    HELD,
    RETURNS,
    VALUED_LOTS,
)
from foliomill.plans.market_sql import FILLED_PRICE_CALENDAR

_POSITIONS = f"""(
SELECT client_id, ticker, sum(lot_value) AS worth FROM {VALUED_LOTS}
WHERE client_id IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL)"""

TICKER_EXPOSURE = f"""
SELECT *, rank() OVER by_value AS value_rank,
       sum(total_value) OVER by_value / nullif(sum(total_value) OVER (), 0) AS cumulative_share
FROM (SELECT ticker, count(*) AS holders, sum(worth) AS total_value,
             first(client_id ORDER BY worth DESC, client_id) AS largest_holder
      FROM {_POSITIONS} GROUP BY ticker)
WINDOW by_value AS (ORDER BY total_value DESC)"""

PORTFOLIO_CONCENTRATION = f"""
SELECT client_id, count(*) AS ticker_count, first(ticker ORDER BY nth) AS top_ticker,
       max(weight) AS top_weight, sum(weight) FILTER (nth <= 5) AS top5_weight,
       sum(weight * weight) AS herfindahl
FROM (SELECT *, worth / sum(worth) OVER (PARTITION BY client_id) AS weight,
             row_number() OVER (PARTITION BY client_id ORDER BY worth DESC, ticker) AS nth
      FROM {_POSITIONS} WHERE worth > 0)
GROUP BY client_id"""

_CLASSIFIED_LOTS = f"""(
SELECT client_id, lot_value, risk_profile, risk_class, trend_180 AS trend
FROM {VALUED_LOTS} JOIN {FIRST_PROFILES} USING (client_id)
LEFT JOIN {FIRST_FORECASTS} USING (ticker))"""

RISK_SUITABILITY = f"""
SELECT client_id, risk_profile, sum(abs(lot_value)) AS gross_value,
       sum(if(risk_class >= 1 AND risk_class < risk_profile, abs(lot_value), 0)) AS too_risky_value,
       sum(if(risk_class IN (1, 2, 3), 0, abs(lot_value))) AS unclassified_value,
       too_risky_value / nullif(gross_value, 0) AS too_risky_share
FROM {_CLASSIFIED_LOTS} WHERE risk_profile IN (1, 2, 3) GROUP BY client_id, risk_profile"""

AUM_BREAKDOWN = f"""
SELECT grouping(risk_profile, risk_class, trend)::INTEGER AS totals_code, risk_profile, risk_class,
       trend, count(*) AS positions, count(DISTINCT client_id) AS client_count,
       sum(lot_value) AS total_value
FROM {_CLASSIFIED_LOTS} GROUP BY CUBE (risk_profile, risk_class, trend) HAVING count(*) > 0"""

PROJECTED_AUM = f"""
SELECT client_id, count(day_0) AS covered, count(*) - count(day_0) AS uncovered,
       coalesce(sum(units * day_0), 0) AS value_0, coalesce(sum(units * day_30), 0) AS value_30,
       coalesce(sum(units * day_90), 0) AS value_90, coalesce(sum(units * day_180), 0) AS value_180
FROM holdings h LEFT JOIN {FIRST_FORECASTS} f
  ON f.ticker = h.ticker AND isfinite(units) AND isfinite(day_0) AND isfinite(day_30)
     AND isfinite(day_90) AND isfinite(day_180)
WHERE client_id IS NOT NULL GROUP BY client_id"""

PORTFOLIO_VALUE_HISTORY = f"""
SELECT client_id, price_date, count(*) AS priced_lots, sum(units * price) AS portfolio_value
FROM holdings JOIN ({FILLED_PRICE_CALENDAR}) USING (ticker)
WHERE client_id IS NOT NULL AND isfinite(units) AND price_date IN (
  SELECT DISTINCT price_date FROM prices ORDER BY price_date DESC NULLS LAST LIMIT 25)
GROUP BY ALL"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH moves AS (SELECT * FROM {RETURNS} WHERE daily_return IS NOT NULL),
scenarios AS (
  SELECT client_id, exposure, unnest((SELECT list(DISTINCT price_date) FROM moves)) AS price_date
  FROM (SELECT client_id, sum(worth) AS exposure FROM {_POSITIONS} SEMI JOIN moves USING (ticker)
        GROUP BY client_id)
), losses AS (
  SELECT client_id, exposure, 0 - coalesce(gain, 0) AS loss
  FROM scenarios LEFT JOIN (
    SELECT client_id, price_date, sum(worth * daily_return) AS gain
    FROM {_POSITIONS} JOIN moves USING (ticker) GROUP BY ALL) USING (client_id, price_date)
)
SELECT client_id, exposure, min(loss) AS var_95, avg(loss) AS shortfall_95
FROM (SELECT * FROM losses QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY loss DESC)
                                   <= ceil(count(*) OVER (PARTITION BY client_id) / 20))
GROUP BY ALL"""

_HELD_WITH_COUNTS = f"""(
SELECT *, count(*) OVER (PARTITION BY ticker) AS holders,
       count(*) OVER (PARTITION BY client_id) AS tickers FROM {HELD})"""

_OVERLAPS = f"""(
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_holders,
       a.holders + b.holders - count(*) AS either, a.holders * b.holders AS product
FROM {_HELD_WITH_COUNTS} a JOIN {_HELD_WITH_COUNTS} b USING (client_id) WHERE a.ticker <> b.ticker
GROUP BY a.ticker, b.ticker, a.holders, b.holders HAVING count(*) >= 5)"""

CO_HELD_PAIRS = f"""
SELECT ticker_a, ticker_b, common_holders, common_holders / either AS jaccard,
       common_holders * (SELECT count(DISTINCT client_id) FROM {HELD}) / product AS lift
FROM {_OVERLAPS} WHERE ticker_a < ticker_b"""

CO_HOLDING_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT * FROM {_OVERLAPS} WHERE 100 * common_holders >= 15 * either
), reach AS (
  SELECT ticker, ticker AS other FROM {HELD}
  UNION SELECT ticker, ticker_b FROM reach JOIN links ON ticker_a = other
), members AS (SELECT ticker, min(other) AS group_ticker FROM reach GROUP BY ticker)
SELECT ticker, group_ticker, group_size, group_holders
FROM members JOIN (
  SELECT group_ticker, count(DISTINCT ticker) AS group_size,
         count(DISTINCT client_id) AS group_holders
  FROM members JOIN {HELD} USING (ticker) GROUP BY group_ticker) USING (group_ticker)"""

SIMILAR_PORTFOLIOS = f"""
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS common_tickers,
       count(*) / (a.tickers + b.tickers - count(*)) AS jaccard
FROM {_HELD_WITH_COUNTS} a JOIN {_HELD_WITH_COUNTS} b USING (ticker)
WHERE a.client_id < b.client_id AND a.tickers >= 5 AND b.tickers >= 5
GROUP BY a.client_id, b.client_id, a.tickers, b.tickers HAVING jaccard >= 0.8"""

"""DuckDB SQL equivalents of the jobs in ``portfolios``."""

from foliomill.plans.advice_sql import (
    HOLDING_SIGNALS,
    RECOMMENDATIONS,
    REQUEST_TOTALS,
    SERVED,
    TARGET_POSITIONS,
    priced_buys_sql,
)
from foliomill.plans.common_sql import VALUED_LOTS, round_half_even
from foliomill.plans.loading_sql import CLIENT_POSITIONS

CURRENT_PORTFOLIO = f"""
SELECT * EXCLUDE (client_name, risk_profile) REPLACE ({round_half_even("market_value")} AS market_value)
FROM ({CLIENT_POSITIONS})"""

CURRENT_AUM = f"""
SELECT client_id, count(*) AS positions, coalesce(sum(market_value), 0) AS aum
FROM ({CURRENT_PORTFOLIO}) GROUP BY client_id"""

VALUE_BY_TICKER = f"""
SELECT client_id, ticker, count(*) AS lots, sum(market_value) AS market_value
FROM ({CURRENT_PORTFOLIO}) GROUP BY client_id, ticker"""

TARGET_PORTFOLIO = f"""
SELECT * REPLACE ({round_half_even("market_value")} AS market_value) FROM ({TARGET_POSITIONS})"""

TARGET_AUM = REQUEST_TOTALS

TARGET_VALUE_BY_TICKER = f"""
SELECT *, target_value / nullif(sum(target_value) OVER (PARTITION BY request_id), 0)
          AS target_weight
FROM (SELECT request_id, ticker, client_id,
             coalesce(sum(market_value) FILTER (origin = 'holding'), 0) AS current_value,
             coalesce(sum(market_value), 0) AS target_value
      FROM ({TARGET_PORTFOLIO}) GROUP BY ALL)"""

REPORT_LABELS = f"""
SELECT request_id, CASE WHEN has_lots THEN client_id || '(Current Pfolio)' END AS current_title,
       CASE WHEN has_lots THEN printf(caption, current_aum) END AS current_caption,
       client_id || '(Target Pfolio)' AS target_title, printf(caption, target_aum) AS target_caption
FROM (SELECT *, client_id IN (SELECT client_id FROM holdings) AS has_lots,
             'Asset under Management (AUM) : $%.2f' AS caption FROM ({TARGET_AUM}))"""

SCENARIO_GRID = f"""
WITH requests AS (
  SELECT row_number() OVER (ORDER BY client_id, risk_class, horizon_months) AS request_id, *
  FROM (SELECT DISTINCT client_id, risk_class, 1000 AS amount, unnest([1, 3, 6]) AS horizon_months
        FROM candidates WHERE risk_class IS NOT NULL)
)
SELECT client_id, risk_class, horizon_months, buy_count, current_aum, target_aum,
       row_number() OVER (PARTITION BY client_id
                          ORDER BY target_aum DESC, risk_class DESC, horizon_months) = 1 AS is_best
FROM requests JOIN ({TARGET_AUM}) USING (request_id, client_id)"""

REBALANCED_AUM = f"""
WITH lots AS (
  SELECT client_id, lot_value, lot_value > 0 AND seq IN (
           SELECT holding_seq FROM ({HOLDING_SIGNALS}) WHERE recommendation = 'Sell') AS is_sold
  FROM {VALUED_LOTS}
), sales AS (
  SELECT s.*, coalesce(sum(lot_value) FILTER (is_sold), 0) AS proceeds,
         coalesce(sum(lot_value) FILTER (NOT is_sold), 0) AS kept_value
  FROM {SERVED} s LEFT JOIN lots ON lots.client_id = s.client_id GROUP BY ALL
), enlarged AS (
  SELECT * REPLACE (amount + proceeds::HUGEINT AS amount) FROM sales
), bought AS (
  SELECT request_id, sum({round_half_even("projected_value")}) AS total FROM {priced_buys_sql("enlarged")}
  GROUP BY request_id
)
SELECT request_id, client_id, proceeds, kept_value, coalesce(total, 0) AS bought_value,
       CASE WHEN buy_rows = 0 THEN amount::DOUBLE ELSE 0 END AS cash,
       kept_value + bought_value + cash AS rebalanced_aum
FROM enlarged LEFT JOIN bought USING (request_id)"""

NET_ORDER_FLOW = f"""
WITH latest AS (
  SELECT * FROM {SERVED}
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY submitted_at DESC, request_id DESC) = 1
), trades AS (
  SELECT ticker, client_id, true AS is_buy, cents::DECIMAL(30, 0) * 0.01 AS dollars
  FROM {priced_buys_sql("latest")}
  UNION ALL
  SELECT ticker, client_id, false, lot_value::HUGEINT::DECIMAL(30, 0) FROM {VALUED_LOTS}
  WHERE seq IN (SELECT source_seq FROM ({RECOMMENDATIONS}) SEMI JOIN latest USING (request_id)
                WHERE origin = 'holding' AND recommendation = 'Sell')
)
SELECT ticker, count(DISTINCT client_id) FILTER (is_buy) AS buyers,
       count(DISTINCT client_id) FILTER (NOT is_buy) AS sellers,
       coalesce(sum(dollars) FILTER (is_buy), 0)::DECIMAL(38, 2) AS buy_amount,
       coalesce(sum(dollars) FILTER (NOT is_buy), 0)::DECIMAL(38, 2) AS sell_amount,
       (buy_amount - sell_amount)::DECIMAL(38, 2) AS net_amount
FROM trades WHERE ticker IS NOT NULL GROUP BY ticker"""

"""DuckDB SQL queries for the outputs of the ``advice`` jobs."""

from foliomill.plans.common_sql import (
    FIRST_CLOSES,
    FIRST_FORECASTS,
    FIRST_PROFILES,
    FIRST_SENTIMENT,
    HORIZON_PRICE,
    IS_QUOTED,
    IS_YESTERDAY,
    TREND_COLOR,
    finite_or_null,
    hold_or_sell,
    round_to_hundredths,
    is_valid_price,
    latest_quotes_sql,
    round_half_even,
)
from foliomill.plans.market_sql import HISTORY_WINDOW

RESOLVED_REQUESTS = f"""(
SELECT r.* REPLACE (coalesce(risk_class, risk_profile) AS risk_class), risk_profile,
       p.seq IS NOT NULL AS is_profiled
FROM requests r LEFT JOIN {FIRST_PROFILES} p ON p.client_id = r.client_id)"""

_TRIAGED = f"""(
SELECT *, CASE WHEN NOT coalesce(amount >= 0 AND horizon_months IN (1, 3, 6), false)
               THEN 'invalid_request'
               WHEN NOT is_profiled THEN 'unknown_client'
               WHEN offered_rows = 0 THEN 'no_candidates'
               WHEN matching_rows = 0 THEN 'no_match_for_risk' ELSE 'served' END AS status
FROM (SELECT r.*, count(c.seq) AS offered_rows,
             count(*) FILTER (c.risk_class = r.risk_class) AS matching_rows,
             count(*) FILTER (c.risk_class = r.risk_class AND buy_flag = 'Buy') AS buy_rows
      FROM {RESOLVED_REQUESTS} r LEFT JOIN candidates c ON c.client_id = r.client_id
      GROUP BY ALL))"""

SERVED = f"(SELECT * FROM {_TRIAGED} WHERE status = 'served')"
MATCHING = f"(SELECT * FROM {SERVED} JOIN candidates USING (client_id, risk_class))"
REQUESTED_BUYS = f"""
SELECT request_id, seq AS candidate_seq, ticker, submitted_at
FROM {MATCHING} WHERE buy_flag = 'Buy'"""


def equal_allocation_sql(served: str) -> str:
    """Return SQL that splits each served request's amount equally across its buys.

    The amount per buy is given in whole cents (``cents``) and in dollars (``per_stock``).
    """
    return f"""(
SELECT *, amount::HUGEINT * 100 // nullif(buy_rows, 0) AS floor_cents,
       amount::HUGEINT * 100 % nullif(buy_rows, 0) * 2 AS twice_rest,
       coalesce(floor_cents + CASE WHEN twice_rest = buy_rows THEN floor_cents % 2
                                   ELSE (twice_rest > buy_rows)::INTEGER END, 0) AS cents,
       (cents || 'e-2')::DOUBLE AS per_stock
FROM {served})"""


def priced_buys_sql(served: str) -> str:
    """Return SQL for served requests' buys, with prices, units and unrounded projected value."""
    return f"""(
SELECT *, per_stock / nullif(day_0, 0) AS exact_units, {round_to_hundredths("exact_units")} AS units,
       {finite_or_null(f"exact_units * {HORIZON_PRICE}")} AS projected_value
FROM (SELECT s.*, c.seq AS candidate_seq, c.ticker, {finite_or_null("f.day_0")} AS day_0,
             {finite_or_null("f.day_30")} AS day_30, {finite_or_null("f.day_90")} AS day_90,
             {finite_or_null("f.day_180")} AS day_180
      FROM {equal_allocation_sql(served)} s
      JOIN candidates c ON c.client_id = s.client_id AND c.risk_class = s.risk_class
      LEFT JOIN {FIRST_FORECASTS} f ON f.ticker = c.ticker WHERE buy_flag = 'Buy'))"""


TARGET_POSITIONS = f"""
SELECT request_id, client_id, 'holding' AS origin, h.seq AS source_seq, ticker,
       {finite_or_null("units")} AS units, {finite_or_null("unit_price")} AS unit_price,
       {finite_or_null("market_value")} AS market_value
FROM {SERVED} JOIN client_profiles USING (client_id) JOIN holdings h USING (client_id)
UNION ALL
SELECT request_id, client_id, 'buy', candidate_seq, ticker, units, day_0, projected_value
FROM {priced_buys_sql(SERVED)}"""

REQUEST_TOTALS = f"""
SELECT request_id, s.client_id, buy_rows AS buy_count, per_stock,
       coalesce(sum({round_half_even("market_value")}) FILTER (origin = 'holding'), 0) AS current_aum,
       coalesce(sum({round_half_even("market_value")}), 0) AS target_aum
FROM {equal_allocation_sql(SERVED)} s LEFT JOIN ({TARGET_POSITIONS}) USING (request_id) GROUP BY ALL"""

REQUEST_TRIAGE = f"""
SELECT request_id, client_id, risk_class, status, matching_rows, buy_rows FROM {_TRIAGED}"""

TICKER_SIGNALS = f"""(
SELECT f.* RENAME (seq AS forecast_seq, trend_180 AS trend), s.seq AS sentiment_seq,
       coalesce(s.sentiment, 'Neutral') AS sentiment, coalesce(s.ss_rank, 2) AS ss_rank,
       {hold_or_sell("f.trend_180", "coalesce(s.ss_rank, 2)")} AS recommendation
FROM forecasts f LEFT JOIN sentiment s ON s.ticker = f.ticker)"""

HOLDING_SIGNALS = f"""
SELECT seq AS holding_seq, forecast_seq, sentiment_seq, client_id, ticker, trend, risk_class,
       sentiment, ss_rank, recommendation
FROM holdings JOIN {TICKER_SIGNALS} USING (ticker)"""

CANDIDATE_ADVICE = f"""
SELECT request_id, client_id, 'candidate' AS origin, seq AS source_seq, ticker, trend_180 AS trend,
       {HORIZON_PRICE} AS predicted_price, risk_class, sentiment, buy_flag AS recommendation
FROM {MATCHING}"""

HOLDING_ADVICE = f"""
SELECT request_id, client_id, 'holding' AS origin, seq AS source_seq, ticker, trend,
       {HORIZON_PRICE} AS predicted_price, t.risk_class, sentiment, recommendation
FROM {SERVED} JOIN holdings USING (client_id) JOIN {TICKER_SIGNALS} t USING (ticker)"""

ALL_ADVICE = f"{CANDIDATE_ADVICE} UNION ALL {HOLDING_ADVICE}"
RECOMMENDATIONS = f"SELECT * FROM ({ALL_ADVICE}) WHERE {IS_QUOTED}"

BOARD_ENTRIES = f"""
SELECT request_id, client_id, ticker, trend, {TREND_COLOR} AS color FROM ({RECOMMENDATIONS})"""

QUOTE_BOARD = f"""
SELECT e.*, close_price, '$ ' || printf('%.2f', close_price) AS price_label
FROM ({BOARD_ENTRIES}) e
LEFT JOIN (SELECT ticker, {round_to_hundredths("close_price")} AS close_price
           FROM {FIRST_CLOSES} WHERE {IS_YESTERDAY}) q ON q.ticker = e.ticker"""

PRICE_HISTORY = f"""
SELECT * FROM ({HISTORY_WINDOW})
SEMI JOIN (SELECT horizon_months, ticker FROM ({RECOMMENDATIONS}) JOIN requests USING (request_id))
  USING (horizon_months, ticker)
WHERE ticker IN (SELECT ticker FROM forecast_prices)"""

SINGLE_CLIENT_ADVICE = f"""
WITH requests AS (
  SELECT 0 AS request_id, 'CL000000008' AS client_id, NULL::INTEGER AS risk_class, 1000 AS amount,
         1 AS horizon_months
)
SELECT a.* EXCLUDE (request_id), current_aum, target_aum
FROM ({RECOMMENDATIONS}) a JOIN ({REQUEST_TOTALS}) t ON t.request_id = a.request_id"""

CLIENT_LIST = """
SELECT row_number() OVER (ORDER BY client_id) - 1 AS list_position, client_id
FROM (SELECT DISTINCT client_id FROM client_profiles WHERE client_id IS NOT NULL)"""

RISK_PROFILE_LIST = """
SELECT (row_number() OVER (ORDER BY extra, risk_class) - 1)::INTEGER AS list_position, risk_class
FROM (SELECT risk_class, false AS extra FROM candidates WHERE risk_class IS NOT NULL
      UNION SELECT 0, true)"""

ADVISED_TICKERS = f"""
SELECT request_id, ticker, client_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY origin, source_seq) - 1)::INTEGER
         AS list_position,
       origin AS first_origin
FROM (SELECT * FROM ({RECOMMENDATIONS})
      QUALIFY row_number() OVER (PARTITION BY request_id, ticker ORDER BY origin, source_seq) = 1)
"""

FORECAST_COVERAGE = f"""
SELECT ticker, count(DISTINCT request_id) AS request_count,
       ticker IN (SELECT ticker FROM forecast_prices) AS has_forecast,
       ticker IN (SELECT ticker FROM prices) AS has_history
FROM ({RECOMMENDATIONS}) GROUP BY ticker"""

TOP_BUY_CANDIDATES = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY expected_gain DESC, ticker)::INTEGER
         AS buy_rank,
       client_id, ticker, expected_gain
FROM (SELECT DISTINCT request_id, client_id, ticker, {HORIZON_PRICE} / day_0 - 1 AS expected_gain
      FROM {priced_buys_sql(SERVED)} WHERE day_0 > 0 AND {HORIZON_PRICE} > 0)
QUALIFY buy_rank <= 3"""

RECOMMENDATION_COUNTS = """
count(*) FILTER (recommendation = 'Buy') AS buy_rows,
count(*) FILTER (recommendation = 'Hold') AS hold_rows,
count(*) FILTER (recommendation = 'Sell') AS sell_rows"""

ADVICE_CONFLICTS = f"""
SELECT request_id, ticker, client_id, {RECOMMENDATION_COUNTS} FROM ({RECOMMENDATIONS})
GROUP BY ALL HAVING sell_rows > 0 AND (buy_rows > 0 OR hold_rows > 0)"""


def _price_differs_sql(name: str) -> str:
    return (
        f"{finite_or_null(f'c.{name}')} IS DISTINCT FROM {finite_or_null(f'f.{name}')}"
    )


CANDIDATE_DRIFT = f"""
SELECT c.seq AS candidate_seq, client_id, ticker,
       {" OR ".join(map(_price_differs_sql, ["day_30", "day_90", "day_180"]))} AS price_differs,
       c.trend_180 IS DISTINCT FROM f.trend_180 AS trend_differs,
       c.risk_class IS DISTINCT FROM f.risk_class AS class_differs,
       coalesce(c.sentiment, 'Neutral') <> coalesce(s.sentiment, 'Neutral') AS sentiment_differs
FROM candidates c JOIN {FIRST_FORECASTS} f USING (ticker)
LEFT JOIN {FIRST_SENTIMENT} s USING (ticker)
WHERE price_differs OR trend_differs OR class_differs OR sentiment_differs"""

BUY_ADVICE_OUTCOMES = f"""
SELECT request_id, candidate_seq, b.ticker, ts AS entry_ts, entry_price,
       market_price AS latest_price, market_price / entry_price - 1 AS gain
FROM ({REQUESTED_BUYS}) b
ASOF LEFT JOIN (SELECT ticker, ts, arg_max(adj_close, seq) AS entry_price FROM market_quotes
                WHERE {is_valid_price("adj_close")} GROUP BY ALL) q
  ON q.ticker = b.ticker AND submitted_at >= ts
LEFT JOIN {latest_quotes_sql(is_valid_price("adj_close"))} l ON l.ticker = b.ticker"""

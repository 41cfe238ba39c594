"""DuckDB reference queries for the ``requests`` jobs' output after consuming the full stream."""

from foliomill.plans.advice_sql import (
    RECOMMENDATION_COUNTS,
    RECOMMENDATIONS,
    REQUEST_TOTALS,
    REQUEST_TRIAGE,
    REQUESTED_BUYS,
)
from foliomill.plans.common_sql import VALID_QUOTES

ANSWER_SUMMARIES = f"""
SELECT request_id, t.client_id, status, count(origin) AS advice_rows, {RECOMMENDATION_COUNTS},
       target_aum
FROM ({REQUEST_TRIAGE}) t LEFT JOIN ({RECOMMENDATIONS}) USING (request_id)
LEFT JOIN ({REQUEST_TOTALS}) USING (request_id)
GROUP BY ALL"""

BUY_FILLS = f"""
SELECT request_id, candidate_seq, ticker, seq AS quote_seq, ts AS fill_ts, close_price AS fill_price
FROM ({REQUESTED_BUYS}) JOIN {VALID_QUOTES} USING (ticker)
WHERE ts >= submitted_at AND epoch_us(ts) < epoch_us(submitted_at) + 300000000
QUALIFY row_number() OVER (PARTITION BY request_id, candidate_seq ORDER BY ts, seq) = 1"""

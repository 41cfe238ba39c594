"""DuckDB SQL equivalents of the jobs in ``steps``, excluding queries reused by other modules."""

from foliomill.plans.advice_sql import (
    ALL_ADVICE,
    MATCHING,
    REQUEST_TRIAGE,
    RESOLVED_REQUESTS,
    SERVED,
    TICKER_SIGNALS,
    equal_allocation_sql,
    priced_buys_sql,
)
from foliomill.plans.common_sql import (
    AS_OF,
    FIRST_CLOSES,
    IS_YESTERDAY,
    finite_or_null,
    latest_quotes_sql,
    utc_date,
    round_half_even,
)
from foliomill.plans.loading_sql import CLIENT_POSITIONS

VALIDATED_HOLDINGS = f"""
SELECT seq, client_id, ticker, {finite_or_null("units")} AS units, {finite_or_null("unit_price")} AS unit_price,
       {finite_or_null("market_value")} AS market_value
FROM holdings"""

REQUESTERS_HOLDINGS = (
    f"{VALIDATED_HOLDINGS} WHERE client_id IN (SELECT client_id FROM requests)"
)

ROUNDED_HOLDINGS = f"""
SELECT * REPLACE ({round_half_even("market_value")} AS market_value) FROM ({VALIDATED_HOLDINGS})"""

PROFILED_HOLDINGS = f"SELECT * EXCLUDE (client_name) FROM ({CLIENT_POSITIONS})"

REPORTED_POSITIONS = f"""
SELECT client_id, ticker, units, unit_price, market_value FROM ({CLIENT_POSITIONS})"""

RESOLVED_RISK = (
    f"SELECT request_id, client_id, risk_profile, risk_class FROM {RESOLVED_REQUESTS}"
)

ELIGIBLE_REQUESTS = f"""
SELECT request_id, client_id, risk_class, amount, horizon_months,
       coalesce(client_id IN (SELECT client_id FROM holdings), false) AS has_holdings
FROM {SERVED}"""

UNSERVED_REQUESTS = f"""
SELECT request_id, client_id, status AS reason FROM ({REQUEST_TRIAGE}) WHERE status <> 'served'"""

MATCHING_CANDIDATES = f"""
SELECT request_id, seq AS candidate_seq, ticker, risk_class, buy_flag FROM {MATCHING}"""

HOLDING_SENTIMENT = """
SELECT h.seq AS holding_seq, s.seq AS sentiment_seq, client_id, ticker, s.sentiment, ss_rank
FROM holdings h LEFT JOIN sentiment s USING (ticker)"""

DEFAULTED_SENTIMENT = f"""
SELECT * REPLACE (coalesce(sentiment, 'Neutral') AS sentiment, coalesce(ss_rank, 2) AS ss_rank)
FROM ({HOLDING_SENTIMENT})"""

HOLDING_FORECASTS = f"""
SELECT ticker, h.seq AS holding_seq, client_id, f.seq AS forecast_seq, {finite_or_null("day_0")} AS day_0,
       {finite_or_null("day_30")} AS day_30, {finite_or_null("day_90")} AS day_90, {finite_or_null("day_180")} AS day_180,
       trend_180, risk_class
FROM holdings h JOIN forecasts f USING (ticker)"""

HOLD_OR_SELL = f"""
SELECT ticker, forecast_seq, sentiment_seq, trend, ss_rank, recommendation FROM {TICKER_SIGNALS}"""

PRICED_ADVICE = f"""
SELECT a.*, market_price
FROM ({ALL_ADVICE}) a JOIN {latest_quotes_sql(f"ts <= {AS_OF}")} q ON q.ticker = a.ticker"""

BUY_COUNTS = f"SELECT request_id, client_id, buy_rows AS buy_count FROM {SERVED}"

EQUAL_ALLOCATIONS = f"SELECT request_id, amount, buy_rows AS buy_count, per_stock FROM {equal_allocation_sql(SERVED)}"

BUY_FORECASTS = f"""
SELECT request_id, candidate_seq, ticker, day_0, day_30, day_90, day_180
FROM {priced_buys_sql(SERVED)}"""

BUY_UNITS = f"""
SELECT request_id, candidate_seq, ticker, per_stock, day_0, units FROM {priced_buys_sql(SERVED)}"""

BUY_VALUES = f"""
SELECT request_id, candidate_seq, ticker, horizon_months, projected_value
FROM {priced_buys_sql(SERVED)}"""

QUOTE_DATES = f"""
SELECT request_id, ({utc_date("submitted_at")} - 1)::VARCHAR AS start_date,
       {utc_date("submitted_at")}::VARCHAR AS end_date
FROM requests"""

PREVIOUS_CLOSES = f"SELECT * FROM {FIRST_CLOSES} WHERE {IS_YESTERDAY}"

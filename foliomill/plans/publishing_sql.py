"""DuckDB SQL equivalents of the jobs in ``publishing``."""

from foliomill.plans import advice_sql, portfolios_sql
from foliomill.plans.common_sql import SERIES

_CLIENTS = "count(DISTINCT client_id)"
_TICKERS = "count(DISTINCT ticker)"
_NONE = "NULL::BIGINT"

RUN_MANIFEST = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count, {client_count_expr} AS client_count, "
    f"{ticker_count_expr} AS ticker_count FROM ({query})"
    for name, query, client_count_expr, ticker_count_expr in [
        ("current_portfolio", portfolios_sql.CURRENT_PORTFOLIO, _CLIENTS, _TICKERS),
        ("current_aum", portfolios_sql.CURRENT_AUM, _CLIENTS, _NONE),
        ("request_triage", advice_sql.REQUEST_TRIAGE, _CLIENTS, _NONE),
        ("recommendations", advice_sql.RECOMMENDATIONS, _CLIENTS, _TICKERS),
        ("target_portfolio", portfolios_sql.TARGET_PORTFOLIO, _CLIENTS, _TICKERS),
        ("target_aum", portfolios_sql.TARGET_AUM, _CLIENTS, _NONE),
        ("quote_board", advice_sql.QUOTE_BOARD, _CLIENTS, _TICKERS),
        ("price_history", advice_sql.PRICE_HISTORY, _NONE, _TICKERS),
    ]
)

PRICE_SHEETS = f"""
WITH places AS (
  SELECT ticker, (row_number() OVER (ORDER BY ticker) - 1) // 200 AS sheet_no
  FROM (SELECT DISTINCT ticker FROM {SERIES})
), grid AS (
  SELECT *, unnest((SELECT list(DISTINCT price_date) FROM {SERIES})) AS price_date FROM places
)
SELECT sheet_no, price_date, min(ticker) AS first_ticker, list(price ORDER BY ticker) AS cells
FROM grid LEFT JOIN {SERIES} USING (ticker, price_date) GROUP BY sheet_no, price_date"""

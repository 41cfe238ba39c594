"""DuckDB SQL equivalents of the jobs in ``loading``."""

from foliomill.plans.common_sql import finite_or_null

CLIENT_POSITIONS = f"""
SELECT p.seq AS profile_seq, h.seq AS holding_seq, client_id, client_name, risk_profile, ticker,
       {finite_or_null("units")} AS units, {finite_or_null("unit_price")} AS unit_price,
       {finite_or_null("market_value")} AS market_value
FROM client_profiles p JOIN holdings h USING (client_id)"""

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_NULL_MARKERS = "('', 'NA', 'NaN')"

_LINES = f"""(
SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN
         [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
          FOR f IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)] END AS fields
FROM csv_lines)"""

_DATA_LINES = f"""(
SELECT d.*, h.fields AS names, row_number() OVER (PARTITION BY file_name ORDER BY d.line_no) AS nth
FROM {_LINES} d JOIN {_LINES} h USING (file_name)
WHERE h.is_header AND NOT d.is_header AND d.line_text <> '')"""


def _field_by_name(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _text(name: str) -> str:
    return f"CASE WHEN {_field_by_name(name)} NOT IN {_NULL_MARKERS} THEN {_field_by_name(name)} END"


def _parse_number(text_expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number_expr = finite_or_null(f"TRY_CAST({text_expr} AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN {number_expr} END"
    )


def _parse_integer_field(name: str) -> str:
    number_expr = _parse_number(_field_by_name(name))
    return f"CASE WHEN {number_expr} = floor({number_expr}) THEN TRY_CAST({number_expr} AS INTEGER) END"


def _validate_lines_sql(
    feed: str, required_cols: list[str], is_invalid: str, reason: str, skipped: int = 0
) -> str:
    return f"""(
SELECT *, '{feed}' AS feed,
       CASE WHEN names IS NULL OR NOT list_has_all(names, {required_cols}) THEN 'missing_column'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN {is_invalid} THEN '{reason}' END AS reason
FROM {_DATA_LINES} WHERE starts_with(file_name, '{feed}/') AND nth > {skipped})"""


def _validate_records_sql(
    feed: str, text_cols: list[str], numeric_cols: list[str], integer_col: str
) -> str:
    parse_exprs = {name: _parse_number(_field_by_name(name)) for name in numeric_cols}
    parse_exprs[integer_col] = _parse_integer_field(integer_col)
    is_invalid = " OR ".join(
        f"{_text(name)} IS NOT NULL AND {expr} IS NULL"
        for name, expr in parse_exprs.items()
    )
    return _validate_lines_sql(
        feed, [*text_cols, *parse_exprs], is_invalid, "bad_number"
    )


_DATE = f"""CASE WHEN regexp_full_match({_field_by_name("Date")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
AND {_field_by_name("Date")} >= '0001' THEN TRY_CAST({_field_by_name("Date")} AS DATE) END"""
_HORIZONS = ["Day_30", "Day_90", "Day_180"]
_HORIZON_PRICES = ", ".join(
    f"{_parse_number(_field_by_name(name))} AS {name.lower()}" for name in _HORIZONS
)

_CANDIDATE_LINES = _validate_records_sql(
    "candidates",
    ["Client_ID", "Ticker", "Trend_180", "Sentiment", "Buy/Not"],
    _HORIZONS,
    "volatile",
)
_FORECAST_LINES = _validate_records_sql(
    "forecasts", ["Ticker", "Trend_180"], ["Day_0", *_HORIZONS], "Volatile"
)
_SENTIMENT_LINES = _validate_records_sql(
    "sentiment", ["Ticker", "Sentiment"], [], "ss_rank"
)
_PRICE_LINES = _validate_lines_sql(
    "prices", ["Date"], f"{_DATE} IS NULL", "bad_date", skipped=1
)
_FORECAST_PRICE_LINES = _validate_lines_sql(
    "forecast_prices", ["Date"], f"{_DATE} IS NULL", "bad_date"
)

DELIVERED_CANDIDATES = f"""
SELECT file_name, line_no, {_text("Client_ID")} AS client_id, {_text("Ticker")} AS ticker,
       {_text("Trend_180")} AS trend_180, {_HORIZON_PRICES},
       {_parse_integer_field("volatile")} AS risk_class, {_text("Sentiment")} AS sentiment,
       {_text("Buy/Not")} AS buy_flag
FROM {_CANDIDATE_LINES} WHERE reason IS NULL"""

DELIVERED_FORECASTS = f"""
SELECT file_name, line_no, {_text("Ticker")} AS ticker, {_parse_number(_field_by_name("Day_0"))} AS day_0,
       {_HORIZON_PRICES}, {_text("Trend_180")} AS trend_180,
       {_parse_integer_field("Volatile")} AS risk_class
FROM {_FORECAST_LINES} WHERE reason IS NULL"""

DELIVERED_SENTIMENT = f"""
SELECT file_name, line_no, {_text("Ticker")} AS ticker, {_text("Sentiment")} AS sentiment,
       {_parse_integer_field("ss_rank")} AS ss_rank
FROM {_SENTIMENT_LINES} WHERE reason IS NULL"""


def _unpivot_prices_sql(lines_sql: str) -> str:
    return f"""
SELECT file_name, line_no, ticker, price_date, {_parse_number("cell")} AS price
FROM (SELECT file_name, line_no, {_DATE} AS price_date, unnest(names) AS ticker,
             unnest(fields) AS cell, generate_subscripts(names, 1) AS column_no
      FROM {lines_sql} WHERE reason IS NULL)
WHERE ticker NOT IN ('', 'Date')
QUALIFY row_number() OVER (PARTITION BY file_name, line_no, ticker ORDER BY column_no) = 1"""


DELIVERED_PRICES = _unpivot_prices_sql(_PRICE_LINES)
DELIVERED_FORECAST_PRICES = _unpivot_prices_sql(_FORECAST_PRICE_LINES)

REJECTED_LINES = " UNION ALL ".join(
    f"SELECT file_name, line_no, feed, reason, line_text FROM {lines_sql} WHERE reason IS NOT NULL"
    for lines_sql in (
        _CANDIDATE_LINES,
        _FORECAST_LINES,
        _SENTIMENT_LINES,
        _PRICE_LINES,
        _FORECAST_PRICE_LINES,
    )
)

INFERRED_SCHEMAS = f"""
WITH header_fields AS (
  SELECT file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
  FROM {_LINES} WHERE is_header AND line_text <> ''
), cells AS (
  SELECT file_name, unnest(fields) AS cell, generate_subscripts(fields, 1) AS column_no
  FROM {_DATA_LINES} WHERE len(fields) = len(names)
), counts AS (
  SELECT file_name, column_no, column_name,
         count(*) FILTER (cell NOT IN {_NULL_MARKERS}) AS value_count,
         count(*) FILTER (cell IN {_NULL_MARKERS}) AS missing_count,
         count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS integers,
         count({_parse_number("cell")}) AS numbers
  FROM header_fields LEFT JOIN cells USING (file_name, column_no) GROUP BY ALL
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE value_count WHEN 0 THEN NULL WHEN integers THEN 'integer' WHEN numbers THEN 'number'
            ELSE 'text' END AS inferred_type, value_count, missing_count
FROM counts"""

INFERRED_CELLS = f"""
WITH cells AS (
  SELECT file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no,
         unnest([if(f IN {_NULL_MARKERS}, NULL, f) FOR f IN fields]) AS cell
  FROM {_DATA_LINES} WHERE len(fields) = len(names)
), typed AS (
  SELECT *, if(inferred_type = 'integer'
               AND count(cell) OVER whole > count(TRY_CAST(cell AS BIGINT)) OVER whole,
               'text', inferred_type) AS column_type
  FROM cells JOIN ({INFERRED_SCHEMAS}) USING (file_name, column_no)
  WINDOW whole AS (PARTITION BY file_name, column_no)
)
SELECT file_name, line_no, column_no, column_name, column_type,
       CASE column_type WHEN 'integer' THEN TRY_CAST(cell AS BIGINT) END AS integer_value,
       CASE column_type WHEN 'number' THEN TRY_CAST(cell AS DOUBLE) END AS number_value,
       CASE column_type WHEN 'text' THEN cell END AS text_value
FROM typed"""


def _audit_check_sql(table: str, check_name: str, bad_count_expr: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, {bad_count_expr} AS bad_rows, "
        f"count(*) AS total_rows FROM {table}"
    )


def _orphan_count_sql(key: str, reference_table: str) -> str:
    reference_keys_sql = f"SELECT {key} FROM {reference_table} WHERE {key} IS NOT NULL"
    return f"count({key}) FILTER ({key} NOT IN ({reference_keys_sql}))"


_CLIENT_TICKER_KEY = (
    "CASE WHEN client_id || ticker IS NOT NULL THEN [client_id, ticker] END"
)
_KEYS_BY_TABLE = {
    "client_profiles": "client_id",
    "forecasts": "ticker",
    "sentiment": "ticker",
    "holdings": _CLIENT_TICKER_KEY,
    "candidates": _CLIENT_TICKER_KEY,
}
_REFERENTIAL_CHECKS = {
    "unknown_client": _orphan_count_sql("client_id", "client_profiles"),
    "no_forecast": _orphan_count_sql("ticker", "forecasts"),
    "no_quote": _orphan_count_sql("ticker", "market_quotes"),
}

INPUT_AUDIT = " UNION ALL ".join(
    [
        *(
            _audit_check_sql(table, "null_key", f"count(*) - count({key})")
            for table, key in _KEYS_BY_TABLE.items()
        ),
        *(
            _audit_check_sql(
                table, "repeated_key", f"count({key}) - count(DISTINCT {key})"
            )
            for table, key in _KEYS_BY_TABLE.items()
        ),
        *(
            _audit_check_sql(table, *check)
            for table in ("holdings", "candidates")
            for check in _REFERENTIAL_CHECKS.items()
        ),
        _audit_check_sql(
            "holdings",
            "missing_value",
            f"count(*) - count({finite_or_null('market_value')})",
        ),
    ]
)


def _near_miss_keys_sql(table: str, key: str, reference_table: str) -> str:
    trim_chars = "' ' || chr(9) || chr(160)"
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, t.{key} AS stored_value,
       min(k.{key}) AS intended_value, row_count
FROM (SELECT {key}, count(*) AS row_count FROM {table} ANTI JOIN {reference_table} USING ({key})
      GROUP BY ALL) t
JOIN {reference_table} k ON upper(trim(t.{key}, {trim_chars})) = upper(trim(k.{key}, {trim_chars}))
GROUP BY t.{key}, row_count"""


NEAR_MISS_KEYS = " UNION ALL ".join(
    [
        _near_miss_keys_sql("holdings", "client_id", "client_profiles"),
        _near_miss_keys_sql("candidates", "client_id", "client_profiles"),
        _near_miss_keys_sql("requests", "client_id", "client_profiles"),
        _near_miss_keys_sql("holdings", "ticker", "forecasts"),
        _near_miss_keys_sql("candidates", "ticker", "forecasts"),
    ]
)

DOUBLE_SUBMITS = """
SELECT request_id, client_id, lag(request_id) OVER form AS repeated_request_id,
       (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER form)) / 1e6 AS seconds_later
FROM requests WHERE client_id IS NOT NULL
WINDOW form AS (PARTITION BY client_id, risk_class, amount, horizon_months
                ORDER BY submitted_at, request_id)
QUALIFY seconds_later <= 10"""

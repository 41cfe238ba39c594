"""DuckDB SQL fragments shared by the reference queries.

The queries are written for clarity rather than speed, and assume each job's default parameters.
"""

AS_OF = "TIMESTAMPTZ '2024-01-30 12:00:00+00'"
IS_YESTERDAY = "ts >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-30 00:00:00+00'"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def is_valid_price(price: str) -> str:
    """Return a SQL predicate that checks whether a price is finite and positive."""
    return f"coalesce(isfinite({price}) AND {price} > 0, false)"


def round_half_even(value: str) -> str:
    """Return SQL that rounds to a whole number, ties to even. Non-finite values become null."""
    return (
        f"(CASE WHEN NOT isfinite({value}) THEN NULL "
        f"WHEN ({value}) - floor({value}) = 0.5 THEN 2 * round(({value}) / 2) "
        f"ELSE round({value}) END + 0e0)"
    )


def round_to_hundredths(value: str) -> str:
    """Return SQL that rounds to two decimal places by scaling by 100."""
    return f"({round_half_even(f'({value}) * 100')} / 100)"


def utc_date(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def hold_or_sell(trend: str, sentiment_rank: str) -> str:
    """Return SQL that derives a Hold or Sell signal from the trend and sentiment rank."""
    return (
        f"CASE WHEN {sentiment_rank} = 3 OR {trend} = 'Down' AND {sentiment_rank} = 2 THEN 'Sell' "
        f"WHEN {trend} = 'Up' OR {trend} = 'Down' AND {sentiment_rank} = 1 THEN 'Hold' END"
    )


def first_row_per_key_sql(table: str, key: str) -> str:
    """Return SQL that deduplicates a table, keeping the lowest-``seq`` row per non-null key."""
    return (
        f"(SELECT * FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq) = 1)"
    )


FIRST_PROFILES = first_row_per_key_sql("client_profiles", "client_id")
FIRST_FORECASTS = first_row_per_key_sql("forecasts", "ticker")
FIRST_SENTIMENT = first_row_per_key_sql("sentiment", "ticker")

HORIZON_PRICE = finite_or_null(
    "CASE horizon_months WHEN 1 THEN day_30 WHEN 3 THEN day_90 ELSE day_180 END"
)
TREND_COLOR = "CASE WHEN trend = 'Down' THEN '#ff0303' ELSE '#33ff33' END"
IS_QUOTED = f"ticker IN (SELECT ticker FROM market_quotes WHERE ts <= {AS_OF})"

VALUED_LOTS = f"(SELECT *, coalesce({round_half_even('market_value')}, 0) AS lot_value FROM holdings)"
HELD = "(SELECT DISTINCT client_id, ticker FROM holdings WHERE client_id || ticker IS NOT NULL)"
VALID_QUOTES = f"""(
SELECT DISTINCT seq, ticker, ts, close_price, {utc_date("ts")} AS quote_date
FROM market_quotes WHERE {is_valid_price("close_price")})"""


def price_series_sql(table: str) -> str:
    """Return SQL for the valid price with the highest ``seq`` per ticker and date."""
    return f"""(
SELECT ticker, price_date, price FROM {table} WHERE price_date IS NOT NULL AND {is_valid_price("price")}
QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY seq DESC) = 1)"""


def latest_quotes_sql(condition: str) -> str:
    """Return SQL for each ticker's latest quote among those matching ``condition``."""
    return f"""(
SELECT ticker, ts AS quote_ts, seq AS quote_seq, {finite_or_null("adj_close")} AS market_price
FROM market_quotes WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC) = 1)"""


SERIES = price_series_sql("prices")
RETURNS = f"""(
SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY price_date) - 1 AS daily_return
FROM {SERIES})"""
FIRST_CLOSES = f"""(
SELECT ticker, {utc_date("ts")} AS quote_date, ts, seq, {finite_or_null("close_price")} AS close_price
FROM market_quotes QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY ts, seq) = 1)
"""

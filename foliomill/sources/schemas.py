"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

_DAILY_PRICES = {
    "seq": "bigint",
    "ticker": "string",
    "price_date": "date",
    "price": "double",
}

# ``seq`` is a row's position in its source, so the "first" of several rows has the lowest ``seq``.
SCHEMAS = {
    "client_profiles": {
        "seq": "bigint",
        "client_id": "string",
        "client_name": "string",
        "risk_profile": "int",
    },
    "holdings": {
        "seq": "bigint",
        "client_id": "string",
        "ticker": "string",
        "units": "double",
        "unit_price": "double",
        "market_value": "double",
    },
    "candidates": {
        "seq": "bigint",
        "client_id": "string",
        "ticker": "string",
        "trend_180": "string",
        "day_30": "double",
        "day_90": "double",
        "day_180": "double",
        "risk_class": "int",
        "sentiment": "string",
        "buy_flag": "string",
    },
    "forecasts": {
        "seq": "bigint",
        "ticker": "string",
        "day_0": "double",
        "day_30": "double",
        "day_90": "double",
        "day_180": "double",
        "trend_180": "string",
        "risk_class": "int",
    },
    "sentiment": {
        "seq": "bigint",
        "ticker": "string",
        "sentiment": "string",
        "ss_rank": "int",
    },
    "prices": _DAILY_PRICES,
    "forecast_prices": _DAILY_PRICES,
    "market_quotes": {
        "seq": "bigint",
        "ticker": "string",
        "ts": "timestamp",
        "close_price": "double",
        "adj_close": "double",
    },
    "requests": {
        "request_id": "bigint",
        "client_id": "string",
        "risk_class": "int",
        "amount": "bigint",
        "horizon_months": "int",
        "submitted_at": "timestamp",
    },
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}

# Lookup keys per table. Selecting the first or last row for a duplicate key requires ``seq``.
_LOOKUP_KEYS = {
    "client_profiles": ["client_id"],
    "forecasts": ["ticker"],
    "sentiment": ["ticker"],
    "prices": ["ticker", "price_date"],
    "forecast_prices": ["ticker", "price_date"],
    "market_quotes": ["ticker", "ts"],
}

# The source types that may be cast to each declared type.
_ACCEPTED_TYPES = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": NumericType,
    "string": StringType,
    "date": DateType,
    "timestamp": TimestampType,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table_name``, then select and cast its columns.

    NaN and infinite doubles become null here, so that downstream code need not handle them. A
    table may omit ``seq`` if its lookup keys are unique; ``seq`` is then derived from a hash of
    each row's values.
    """
    expected = SCHEMAS[table_name]
    is_missing_seq = "seq" in expected and "seq" not in map(str.lower, df.columns)
    if is_missing_seq:
        df = with_derived_seq(df, table_name)
    actual = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for column, dtype in expected.items():
        if column not in actual:
            errors.append(f"required column {column} is missing")
        elif not isinstance(actual[column], _ACCEPTED_TYPES[dtype]):
            errors.append(
                f"column {column} is {actual[column].simpleString()}, not {dtype}"
            )
    if is_missing_seq and not errors and (keys := _LOOKUP_KEYS.get(table_name)):
        if (
            not df.dropna(subset=keys)
            .groupBy(*keys)
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            errors.append(
                f"column seq is required, since rows repeat in {', '.join(keys)}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(_build_cast_expr(column, dtype) for column, dtype in expected.items())
    )


def with_derived_seq(df: DataFrame, table_name: str) -> DataFrame:
    """Add a deterministic, hash-based ``seq`` column to rows that have no source order."""
    hash_columns = (
        column for column in df.columns if column.lower() in SCHEMAS[table_name]
    )
    return df.withColumn("seq", F.xxhash64(F.lit(table_name), *hash_columns))


def _build_cast_expr(column: str, dtype: str) -> str:
    expr = f"CAST({column} AS {dtype})"
    if dtype == "double":
        expr = f"CASE WHEN abs({expr}) < double('Infinity') THEN {expr} END"
    return f"{expr} AS {column}"

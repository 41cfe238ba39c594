"""Column expressions for strict parsing and formatting of CSV fields.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Input files
each have their own schema, and malformed lines must be reported, so lines are split here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomill.functions.numbers import finite_or_null

# Strings that represent a missing value.
MISSING_VALUES = ["", "NA", "NaN"]

# An RFC 4180 field. Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Fast path for the common number format, which has too few digits to overflow a double.
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,30}+(?:\.[0-9]*+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields, or null if quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def quoted_if_needed(text: Column) -> Column:
    """Format text as a CSV field, quoting and escaping it if needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def is_missing(field: Column) -> Column:
    """Check whether a field represents a missing value."""
    return field.isin(MISSING_VALUES)


def is_integer(field: Column) -> Column:
    """Check whether a field contains only digits, with an optional sign."""
    return field.rlike(_INTEGER_PATTERN)


def is_number(field: Column) -> Column:
    """Check whether a field is a finite decimal, with an optional sign and exponent.

    A cast alone would also accept surrounding whitespace, hexadecimal and suffixes such as ``1d``.
    """
    is_finite = finite_or_null(field.try_cast("double")).isNotNull()
    return field.rlike(_PLAIN_DECIMAL_PATTERN) | (
        field.rlike(_DECIMAL_PATTERN) & is_finite
    )


def as_text(field: Column) -> Column:
    """Return the field, or null if it represents a missing value."""
    return F.when(~is_missing(field), field)


def as_number(field: Column) -> Column:
    """Parse the field as a double, or return null if it is not a finite decimal."""
    return F.when(is_number(field), field.try_cast("double"))


def as_whole_number(field: Column) -> Column:
    """Parse the field as a 32-bit integer (``2.0`` is accepted), or return null if invalid."""
    number = field.try_cast("double")
    return F.when(
        field.rlike(_DECIMAL_PATTERN) & (number == F.rint(number)),
        number.try_cast("int"),
    )


def as_date(field: Column) -> Column:
    """Parse the field as a yyyy-MM-dd date, or return null if invalid."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))

"""Schema inference for CSV files: each column gets the narrowest type that fits its values.

All functions except ``read_csv`` take lines as ``(file_name, line_no, line_text)``, from any number
of files. A line is valid if it is correctly quoted and has as many fields as its file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.functions.csv_text import as_text, is_integer, is_number
from foliomill.functions.numbers import zero_if_null
from foliomill.sources.csv_files import read_csv_lines
from foliomill.sources.feeds import LINE_KEY, parse_file_headers, split_records
from foliomill.storage.locations import Location
from foliomill.storage.workspace import materialize

_SPARK_TYPES = {"integer": "bigint", "number": "double", "text": "string"}


class InferredCsvFiles:
    """CSV files with inferred schemas. Lines are parsed once and materialized for reuse."""

    def __init__(self, lines: DataFrame):
        headers = materialize(parse_file_headers(lines))
        is_parseable = (F.col("header_text") != "") & F.isnotnull("names")
        self._headers = headers.where(is_parseable)
        self._bad_headers = headers.where(~is_parseable)
        layouts = self._headers.selectExpr(
            "file_name", "header_no AS last_skipped", "size(names) AS width"
        )
        is_valid = F.size("fields").eqNullSafe(F.col("width"))
        records = split_records(lines, layouts).select(
            *LINE_KEY,
            F.when(is_valid, F.col("fields")).alias("fields"),
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
        )
        self._records = materialize(records)

    def unusable(self) -> DataFrame:
        """Return 'malformed' lines, and the empty or malformed headers that invalidate a file."""
        reason = F.when(F.col("header_text") == "", "empty_header").otherwise(
            "malformed_header"
        )
        headers = self._bad_headers.select(
            "file_name", "header_no", reason, "header_text"
        )
        malformed = self._records.where(F.isnotnull("line_text"))
        return malformed.selectExpr(
            *LINE_KEY, "'malformed' AS reason", "line_text"
        ).union(headers)

    def columns(self) -> DataFrame:
        """Profile each column: its name, counts and ``inferred_type`` (null if it has no values).

        ``column_type`` is the type it is loaded as, falling back to text on 64-bit integer overflow.
        """
        cells = self._records.select(
            "file_name", F.posexplode("fields").alias("position", "field")
        )
        value = as_text(F.col("field"))
        profiles = cells.groupBy("file_name", "position").agg(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.when(F.bool_and(is_integer(value)), "integer")
            .when(F.bool_and(is_number(value)), "number")
            .when(F.count(value) > 0, "text")
            .alias("inferred_type"),
            F.bool_or((F.length(value) > 18) & value.try_cast("bigint").isNull()).alias(
                "overflows"
            ),
        )
        inferred_type = F.col("inferred_type")
        column_names = F.posexplode("names").alias("position", "column_name")
        columns = self._headers.select("file_name", column_names)
        return columns.join(profiles, ["file_name", "position"], "left").select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            "inferred_type",
            zero_if_null("value_count").alias("value_count"),
            zero_if_null("missing_count").alias("missing_count"),
            F.when((inferred_type == "integer") & F.col("overflows"), "text")
            .otherwise(inferred_type)
            .alias("column_type"),
        )

    def cells(self) -> DataFrame:
        """Unpivot valid lines to one row per field, stored in the ``_value`` column of its type."""
        column = F.struct("column_no", "column_name", "column_type")
        layout = F.sort_array(F.collect_list(column)).alias("layout")
        layouts = materialize(self.columns().groupBy("file_name").agg(layout))
        cells = skew_join(self._records, layouts, "file_name").select(
            *LINE_KEY, F.inline(F.arrays_zip("layout", "fields"))
        )
        value_columns = (
            F.when(
                F.col("layout.column_type") == dtype,
                _cast_field(F.col("fields"), dtype),
            ).alias(f"{dtype}_value")
            for dtype in _SPARK_TYPES
        )
        return cells.select(*LINE_KEY, "layout.*", *value_columns)

    def table(self, file_name: str) -> DataFrame:
        """Return one file's valid lines, with a typed column per header field.

        Empty or duplicate column names (case-insensitive) are suffixed with the column number.
        """
        in_file = F.col("file_name") == file_name
        typed_cols = {}
        for column in sorted(self.columns().where(in_file).collect()):
            name = column.column_name
            while not name or name.lower() in typed_cols:
                name += f"_{column.column_no}"
            field = F.get("fields", column.column_no - 1)
            typed_cols[name.lower()] = _cast_field(
                field, column.column_type or "text"
            ).alias(name)
        if not typed_cols:
            raise ValueError(f"There is no file {file_name} with a readable header")
        return self._records.where(in_file & F.isnotnull("fields")).select(
            *typed_cols.values()
        )


def read_csv(spark: SparkSession, uri: str) -> tuple[DataFrame, DataFrame]:
    """Read a CSV path or URI with schema inference, and return its typed rows and invalid lines."""
    location = Location(spark, uri)
    csv_files = InferredCsvFiles(read_csv_lines(location))
    return csv_files.table(location.name), csv_files.unusable()


def _cast_field(field: Column, dtype: str) -> Column:
    return as_text(field).try_cast(_SPARK_TYPES[dtype])

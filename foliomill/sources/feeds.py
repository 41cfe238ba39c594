"""Parse supplier CSV feeds into typed rows and rejected lines.

All functions take lines as ``(file_name, line_no, line_text)``. Every file has its own header, so
headers are parsed into one layout per file and joined back to the lines. A file of any size can
then be validated line by line, regardless of how it is partitioned.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, semi_join
from foliomill.distributed.together import run_concurrently
from foliomill.functions.csv_text import (
    as_date,
    as_number,
    as_text,
    as_whole_number,
    is_missing,
    split_fields,
)
from foliomill.sources.tables import Outputs, Table
from foliomill.storage.workspace import materialize

LINE_KEY = ["file_name", "line_no"]


class Field(NamedTuple):
    """A required column: its CSV header name, its output column name, and its parser."""

    header: str
    name: str
    read: Callable[[Column], Column]


class Feed(NamedTuple):
    """A supplier file format. In a wide feed, each additional column holds one ticker's prices."""

    name: str
    fields: tuple[Field, ...]
    wide: bool = False
    has_filler_line: bool = False


# Supplier columns. Header names match the spelling in the source files.
DATE = Field("Date", "price_date", as_date)
CANDIDATES = Feed(
    "candidates",
    (
        Field("Client_ID", "client_id", as_text),
        Field("Ticker", "ticker", as_text),
        Field("Trend_180", "trend_180", as_text),
        Field("Day_30", "day_30", as_number),
        Field("Day_90", "day_90", as_number),
        Field("Day_180", "day_180", as_number),
        Field("volatile", "risk_class", as_whole_number),
        Field("Sentiment", "sentiment", as_text),
        Field("Buy/Not", "buy_flag", as_text),
    ),
)
FORECASTS = Feed(
    "forecasts",
    (
        Field("Ticker", "ticker", as_text),
        Field("Day_0", "day_0", as_number),
        Field("Day_30", "day_30", as_number),
        Field("Day_90", "day_90", as_number),
        Field("Day_180", "day_180", as_number),
        Field("Trend_180", "trend_180", as_text),
        Field("Volatile", "risk_class", as_whole_number),
    ),
)
SENTIMENT = Feed(
    "sentiment",
    (
        Field("Ticker", "ticker", as_text),
        Field("Sentiment", "sentiment", as_text),
        Field("ss_rank", "ss_rank", as_whole_number),
    ),
)
PRICES = Feed("prices", (DATE,), wide=True, has_filler_line=True)
FORECAST_PRICES = Feed("forecast_prices", (DATE,), wide=True)
FEEDS = (CANDIDATES, FORECASTS, SENTIMENT, PRICES, FORECAST_PRICES)


def get_delivery_path(file_name: Column | str) -> Column:
    """Return a file's delivery path: its name up to the last slash."""
    return F.regexp_replace(file_name, r"/[^/]*\z", "")


def check_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate the feed's data lines, adding a rejection ``reason`` to invalid ones.

    The first matching reason is used: 'missing_column', 'malformed', then 'bad_date' or
    'bad_number'. The result is materialized, so each line is parsed only once.
    """
    lines = _filter_by_feed(lines, feed)
    records = split_records(lines, materialize(_get_file_layouts(lines, feed)))
    raw_values = {
        field: F.get("fields", F.get("positions", index))
        for index, field in enumerate(feed.fields)
    }
    parsed_values = {
        field.name: field.read(F.col(f"{field.name}_text")) for field in feed.fields
    }
    if feed.wide:
        parsed_values["cells"] = F.transform("ticker_columns", _build_price_cell)

    has_required_columns = (F.array_min("positions") >= 0).eqNullSafe(True)
    reason = F.when(~has_required_columns, "missing_column")
    reason = reason.when(~F.size("fields").eqNullSafe(F.col("width")), "malformed")
    for field in feed.fields:
        if field is DATE:
            reason = reason.when(F.isnull(field.name), "bad_date")
        elif field.read is not as_text:
            has_value = ~is_missing(F.col(f"{field.name}_text"))
            reason = reason.when(F.isnull(field.name) & has_value, "bad_number")

    return materialize(
        records.withColumns(
            {f"{field.name}_text": text for field, text in raw_values.items()}
        )
        .withColumns(parsed_values)
        .withColumn("reason", reason)
        .select(
            *LINE_KEY,
            F.lit(feed.name).alias("feed"),
            "reason",
            F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
            *parsed_values,
        )
    )


def parse_accepted_rows(checked: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per accepted line, or per line and ticker if the feed is wide."""
    accepted = checked.where(F.isnull("reason"))
    if not feed.wide:
        return accepted.select(*LINE_KEY, *(field.name for field in feed.fields))
    unpivoted = accepted.select(*LINE_KEY, DATE.name, F.inline("cells"))
    return unpivoted.select(*LINE_KEY, "ticker", DATE.name, "price")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their feed, reason and raw text."""
    return checked.where(F.isnotnull("reason")).select(
        *LINE_KEY, "feed", "reason", "line_text"
    )


def quarantine_rejected_lines(outputs: Outputs, *checked: DataFrame) -> Table:
    """Write rejected lines to a quarantine table partitioned by feed.

    Earlier rejections from the same files are replaced, so corrected lines leave the quarantine.
    """
    table = outputs.table("rejected_csv_lines", partition_by="feed")
    file_names = reduce(
        DataFrame.union, (lines.select("file_name") for lines in checked)
    )
    table.replace_matching(
        reduce(DataFrame.union, map(rejected_lines, checked)), file_names
    )
    return table


def ingest_feed(lines: DataFrame, feed: Feed, outputs: Outputs) -> DataFrame:
    """Quarantine the feed's rejected lines, and return its accepted rows."""
    checked = check_lines(lines, feed)
    quarantine_rejected_lines(outputs, checked)
    return parse_accepted_rows(checked, feed)


def load(lines: DataFrame, feed: Feed, outputs: Outputs) -> DataFrame:
    """Incrementally load delivered files into the feed's table, and return the full table.

    A checksum manifest, written last, tracks loaded files so that they are not parsed again.
    A file that is resent with different content replaces its earlier rows.
    """
    table, manifest = (
        outputs.table(f"delivered_{feed.name}{suffix}") for suffix in ("", "_files")
    )
    lines = _filter_by_feed(lines, feed)
    checksum = F.bit_xor(F.xxhash64("line_no", "line_text")).alias("checksum")
    file_checksums = lines.groupBy("file_name").agg(checksum)
    if manifest.exists():
        file_checksums = materialize(file_checksums.subtract(manifest.read()))
        lines = semi_join(lines, file_checksums, "file_name")
    checked = check_lines(lines, feed)
    file_names = file_checksums.select("file_name")
    run_concurrently(
        lines.sparkSession,
        lambda: quarantine_rejected_lines(outputs, checked),
        lambda: table.replace_matching(parse_accepted_rows(checked, feed), file_names),
    )
    manifest.replace_matching(file_checksums, file_names)
    return table.read()


def _filter_by_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.where(F.col("file_name").startswith(f"{feed.name}/"))


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into column ``names`` (null if its quoting is malformed)."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )
    return first_lines.withColumn("names", split_fields(F.col("header_text")))


def _get_file_layouts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's last line number before the data, column count and column positions."""
    headers = parse_file_headers(lines).withColumnRenamed("header_no", "last_skipped")
    if feed.has_filler_line:
        after_header = _get_data_lines(
            lines, headers.select("file_name", "last_skipped")
        )
        filler_lines = after_header.groupBy("file_name").agg(
            F.min("line_no").alias("last_skipped")
        )
        headers = headers.drop("last_skipped").join(filler_lines, "file_name")

    def get_position(name: Column) -> Column:
        return (F.array_position("names", name) - 1).cast("int")

    def build_ticker_column(name: Column) -> Column:
        return F.struct(name.alias("ticker"), get_position(name).alias("position"))

    required_headers = F.lit([field.header for field in feed.fields])
    layout = {
        "width": F.size("names"),
        "positions": F.transform(required_headers, get_position),
    }
    if feed.wide:
        tickers = F.array_except("names", F.array_append(required_headers, ""))
        layout["ticker_columns"] = F.transform(tickers, build_ticker_column)
    return headers.withColumns(layout).select("file_name", "last_skipped", *layout)


def _get_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's ``last_skipped`` line, joined to its layout."""
    non_empty_lines = lines.where(F.col("line_text") != "")
    return skew_join(non_empty_lines, layouts, "file_name").where(
        "line_no > last_skipped"
    )


def split_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split each data line into a ``fields`` array.

    Text compresses so well that a small input split can hold many lines, and parsing a line
    costs more than shuffling it, so the lines are first repartitioned evenly.
    """
    balanced = lines.repartition(*LINE_KEY)
    return _get_data_lines(balanced, layouts).withColumn(
        "fields", split_fields(F.col("line_text"))
    )


def _build_price_cell(column: Column) -> Column:
    price = as_number(F.get("fields", column["position"]))
    return F.struct(column["ticker"].alias("ticker"), price.alias("price"))

"""Price series pivoted into wide sheets, with a row per date and a column per ticker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.ordered import with_row_number
from foliomill.distributed.vectors import dense_vector, sparse_vector
from foliomill.functions.csv_text import quoted_if_needed
from foliomill.operators.prices import Calendar
from foliomill.sources.csv_files import read_csv_lines
from foliomill.sources.feeds import (
    DATE,
    LINE_KEY,
    PRICES,
    parse_accepted_rows,
    check_lines,
)
from foliomill.sources.tables import Outputs

TICKERS_PER_SHEET = 200
# Loaders skip the line after the header, so it holds this placeholder in every ticker column.
FILLER_CELL = "Close"
SIDECAR_FILE = "unloadable_tickers"


def is_loadable(ticker: Column) -> Column:
    """Check whether a loader would accept ``ticker`` as the header of a price column."""
    return ~(ticker.isin("", DATE.header) | ticker.rlike(r"[\r\n]"))


def assign_sheet_positions(series: DataFrame) -> DataFrame:
    """Return each ticker's ``sheet_no`` and ``column_no``, and the ``width`` of its sheet.

    Tickers are assigned to sheets in code point order.
    """
    tickers = with_row_number(
        series.select("ticker").distinct(), [], ["ticker"], "ticker_no"
    )
    positions = tickers.selectExpr(
        "ticker",
        f"ticker_no DIV {TICKERS_PER_SHEET} AS sheet_no",
        f"ticker_no % {TICKERS_PER_SHEET} AS column_no",
    )
    return positions.withColumn(
        "width", F.count("*").over(Window.partitionBy("sheet_no")).cast("int")
    )


def build_sheet_rows(series: DataFrame, positions: DataFrame) -> DataFrame:
    """Build a row per sheet for every date in any series; missing prices are null in ``cells``."""
    calendar = Calendar(series)
    sheets = positions.where("column_no = 0").withColumnRenamed(
        "ticker", "first_ticker"
    )
    row_key = ["sheet_no", "price_date", "width"]
    cells = series.join(positions, "ticker").repartition(*row_key)
    pivoted = (
        cells.groupBy(*row_key)
        .agg(sparse_vector("column_no", "price").alias("vector"))
        .withColumn("vector", dense_vector("vector", F.col("width")))
    )
    date_spine = sheets.withColumn(
        "day_no", F.explode(F.sequence(F.lit(0), F.lit(len(calendar) - 1)))
    ).withColumn("price_date", calendar.date_of(F.col("day_no")))
    null_cells = F.array_repeat(F.lit(None).cast("double"), "width")
    return date_spine.join(pivoted, row_key, "left").select(
        "sheet_no",
        "price_date",
        "first_ticker",
        F.coalesce("vector", null_cells).alias("cells"),
    )


def render_sheet_lines(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Render each sheet's CSV header, filler and data lines, with ``line_no`` as the sort key.

    Tickers that fail ``is_loadable`` are excluded.
    """
    tickers = F.sort_array(F.collect_list("ticker"))
    headings = positions.groupBy("sheet_no").agg(
        F.filter(tickers, is_loadable).alias("names"),
        F.transform(tickers, is_loadable).alias("kept"),
    )
    rows = rows.join(headings.drop("names"), "sheet_no").withColumn(
        "cells", F.filter("cells", lambda _, column_no: F.get("kept", column_no))
    )

    def build_line(
        section: int, day: Column, first_cell: Column, cells: Column
    ) -> list[Column]:
        text = F.array_join(
            F.array_prepend(cells, first_cell), ",", null_replacement=""
        )
        line_no = F.struct(
            F.lit(section).alias("section"), day.cast("date").alias("day")
        )
        return [F.col("sheet_no"), line_no.alias("line_no"), text.alias("line_text")]

    null_date, day = F.lit(None), F.col("price_date")
    header = build_line(
        1, null_date, F.lit(DATE.header), F.transform("names", quoted_if_needed)
    )
    filler_cells = F.array_repeat(
        F.lit(FILLER_CELL), F.greatest(F.size("names"), F.lit(1))
    )
    filler = build_line(2, null_date, F.lit(""), filler_cells)
    prices = build_line(
        3, day, day.cast("string"), F.col("cells").cast("array<string>")
    )
    return (
        headings.select(*header)
        .union(headings.select(*filler))
        .union(rows.select(*prices))
    )


def read_price_sheets(export: Outputs) -> DataFrame:
    """Read all price series from an export's sheets and its sidecar file."""
    cells = parse_accepted_rows(
        check_lines(read_csv_lines(export.root), PRICES), PRICES
    )
    return (
        cells.where("price IS NOT NULL")
        .drop(*LINE_KEY)
        .union(export.table(SIDECAR_FILE).read())
    )

"""Tests for publishing advice runs, exporting price sheets and rebuilding a single day's bars."""

from datetime import date
from itertools import chain

import pytest

from foliomill.operators.sheets import read_price_sheets
from foliomill.plans import advice_sql, market, market_sql, portfolios_sql, publishing
from foliomill.plans.common_sql import SERIES
from foliomill.plans.publishing import OUTPUT_GROUPS, publish_advice_run
from foliomill.plans.publishing_sql import PRICE_SHEETS, RUN_MANIFEST
from foliomill.sources import feeds
from foliomill.sources.csv_files import read_csv_lines
from foliomill.sources.schemas import SchemaError
from foliomill.sources.tables import Outputs, Table
from tests.compare import assert_matches_sql
from tests.made_up import at, with_seq, make_edge_case_tables, write_rows, write_tables


def test_interrupted_csv_run_publishes_outputs_exactly_once(
    spark, folders, with_stops, tmp_path
):
    input_dir = folders["odd"]
    output_dir = str(tmp_path)
    runs = Outputs(spark, output_dir).versions("advice_run")
    with_stops(
        lambda: runs.current()
        or publish_advice_run(spark, input_dir, output_dir, "csv"),
        output_dir,
    )

    assert {path.name for path in tmp_path.rglob("version=*")} == {"version=000000001"}
    published = Outputs(spark, output_dir).committed("advice_run")
    assert_matches_sql(published.table("manifest").read(), input_dir, RUN_MANIFEST)
    queries = vars(advice_sql) | vars(portfolios_sql)
    for name in chain(*OUTPUT_GROUPS):
        assert_matches_sql(
            published.table(name).read(), input_dir, queries[name.upper()]
        )


def test_readers_see_previous_run_until_new_run_commits(
    spark, folders, monkeypatch, tmp_path
):
    input_dir = folders["odd"]
    output_dir = str(tmp_path)
    original_replace = Table.replace

    def fail_on_quote_board_write(table, df):
        if table.root.name == "quote_board":
            raise InterruptedError
        original_replace(table, df)

    def count_recommendations():
        published = Outputs(spark, output_dir).committed("advice_run")
        return published.table("recommendations").read().count()

    publish_advice_run(spark, input_dir, output_dir)
    initial_count = count_recommendations()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_on_quote_board_write)
        publish_advice_run(spark, input_dir, output_dir, as_of=at("2024-02-01"))
    assert count_recommendations() == initial_count > 0

    # This as_of predates all quotes, so any row would be stale data from a previous run.
    publish_advice_run(spark, input_dir, output_dir, as_of=at("2020-01-01"))
    assert count_recommendations() == 0


def test_run_with_invalid_input_schema_writes_nothing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    write_rows(tmp_path / "in" / "forecast_prices.parquet", "sentiment", [])
    with pytest.raises(
        SchemaError, match="forecast_prices: required column price_date"
    ):
        publish_advice_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_price_series_round_trips_through_price_sheets(spark, tmp_path):
    tickers = ["A.B", 'q"uo,te', " padded ", "NA", *(f"T{n:03d}" for n in range(399))]
    prices = [
        (ticker, date(2023, 12, day), (n + 1) / 7 * 10.0 ** (day * 4 - 12))
        for n, ticker in enumerate(tickers)
        for day in range(1, 6)
        if (n + day) % 3
    ]
    input_dir = write_tables(tmp_path / "in", prices=with_seq(prices))
    outputs = Outputs(spark, str(tmp_path / "out"))
    sheets_df = publishing.export_wide_prices(spark, input_dir, str(outputs.root))
    assert_matches_sql(sheets_df, input_dir, PRICE_SHEETS)

    files = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.rglob("sheet_no=*/*.csv"))
    ]
    assert [lines[1].count(",") for lines in files] == [200, 200, 3]
    for lines in files:
        days = [f"2023-12-0{day}" for day in range(1, 6)]
        assert [line.partition(",")[0] for line in lines] == ["Date", "", *days]
    exported_lines = read_csv_lines(outputs.committed("price_sheets").root)
    ingested_df = feeds.ingest_feed(exported_lines, feeds.PRICES, outputs).drop(
        *feeds.LINE_KEY
    )
    assert_matches_sql(ingested_df.where("price IS NOT NULL"), input_dir, SERIES)


def test_rerunning_a_day_replaces_only_that_days_bars(spark, tmp_path):
    day = date(2024, 1, 30)
    output_dir = str(tmp_path / "out")
    quotes = make_edge_case_tables()["market_quotes"]
    initial_quotes = [quote for quote in quotes if quote[2] < at("2024-01-30 01:00")]
    rerun_quotes = [quote for quote in quotes if quote[2].date() == day]
    market.daily_quote_bars(
        spark, write_tables(tmp_path / "a", market_quotes=initial_quotes), output_dir
    )
    rerun_input_dir = write_tables(tmp_path / "b", market_quotes=rerun_quotes)
    bars_df = market.daily_quote_bars(spark, rerun_input_dir, output_dir, day)
    full_input_dir = write_tables(tmp_path / "c", market_quotes=quotes)
    assert_matches_sql(bars_df, full_input_dir, market_sql.DAILY_QUOTE_BARS)


def test_rerunning_a_day_corrects_each_tickers_next_bar(spark, tmp_path):
    def write_quotes(dir_name, **closes):
        rows = [
            (t, day, close)
            for t, by_day in closes.items()
            for day, close in by_day.items()
        ]
        quotes = with_seq(
            (t, at(f"2024-01-{day}"), close, close) for t, day, close in rows
        )
        return write_tables(tmp_path / dir_name, market_quotes=quotes)

    before_dir = write_quotes(
        "a", CHANGED={11: 1, 12: 2, 15: 4}, GONE={11: 1, 12: 2, 19: 4}, NEW={22: 4}
    )
    after_dir = write_quotes(
        "b", CHANGED={11: 1, 12: 8, 15: 4}, GONE={11: 1, 19: 4}, NEW={12: 1, 22: 4}
    )
    market.daily_quote_bars(spark, before_dir, str(tmp_path / "out"))
    bars_df = market.daily_quote_bars(
        spark, after_dir, str(tmp_path / "out"), date(2024, 1, 12)
    )
    changes_df = bars_df.where("close_price = 4").select("ticker", "day_change")
    assert dict(changes_df.collect()) == {"CHANGED": -0.5, "GONE": 3, "NEW": 3}
    assert_matches_sql(bars_df, after_dir, market_sql.DAILY_QUOTE_BARS)


@pytest.mark.parametrize("loadable", [[], ["A", "Z"]])
def test_tickers_invalid_as_column_names_are_exported_separately(
    spark, tmp_path, caplog, loadable
):
    tickers = ["", "Date", "two\nlines", "back\r", "both\r\nends", *loadable]
    prices = with_seq(
        (ticker, date(2023, 12, 1), n + 0.5) for n, ticker in enumerate(tickers)
    )
    input_dir = write_tables(tmp_path, prices=prices)
    outputs = Outputs(spark, str(tmp_path / "out"))
    publishing.export_wide_prices(spark, input_dir, str(outputs.root))
    assert "5 tickers cannot head a column" in caplog.text
    assert_matches_sql(
        read_price_sheets(outputs.committed("price_sheets")), input_dir, SERIES
    )

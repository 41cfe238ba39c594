"""Check that out-of-order, repeated or interrupted deliveries produce the same stored tables."""

import pytest

from foliomill.plans import advice, maintenance
from foliomill.sources.tables import Outputs
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    at,
    make_csv_line_rows,
    with_seq,
    make_edge_case_tables,
    write_tables,
)
from tests.statements import SQL_BY_JOB, job_name

MERGE_JOBS = [
    maintenance.upsert_price_history,
    maintenance.upsert_forecasts,
    maintenance.replace_client_candidates,
    maintenance.refresh_changed_signals,
    maintenance.advise_from_deliveries,
]


@pytest.mark.parametrize("job", MERGE_JOBS, ids=job_name)
def test_incremental_merges_are_order_independent_and_idempotent(
    spark, folders, side_by_side, tmp_path, job
):
    def check(job):
        tables = make_edge_case_tables()
        root = tmp_path / job.__name__
        for run, path_filter in enumerate(["16/b.csv", "/2024-01-30/", "/2024-01-16"]):
            lines = [line for line in tables["csv_lines"] if path_filter in line[0]]
            input_dir = write_tables(
                root / f"run{run}", **tables | {"csv_lines": lines}
            )
            merged_df = job(spark, input_dir, str(root / "out"))
        assert_matches_sql(merged_df, folders["odd"], SQL_BY_JOB[job])

    side_by_side(check)


@pytest.mark.parametrize(
    "job", [*MERGE_JOBS, maintenance.revalue_holdings], ids=job_name
)
def test_restart_after_any_write_does_not_lose_or_duplicate_rows(
    spark, folders, side_by_side, with_stops, tmp_path, job
):
    def check(job):
        output_dir = str(tmp_path / job.__name__)
        result_df = with_stops(
            lambda: job(spark, folders["odd"], output_dir), output_dir
        )
        assert_matches_sql(result_df, folders["odd"], SQL_BY_JOB[job])

    side_by_side(check)


def test_each_delivery_updates_stored_signals(spark, tmp_path):
    header = "Ticker,Sentiment,ss_rank"
    tables = {
        "holdings": with_seq([("C", ticker, 1, 1, 1) for ticker in ("A", "B", "NONE")]),
        "forecasts": with_seq([(ticker, 1, 1, 1, 1, "Up", 1) for ticker in "AB"]),
    }
    output_dir = str(tmp_path / "out")

    def apply_delivery(delivery_id, line):
        lines = make_csv_line_rows(f"sentiment/{delivery_id}/a.csv", header, line)
        input_dir = write_tables(
            tmp_path / f"in{delivery_id}", csv_lines=lines, **tables
        )
        changes_df = maintenance.refresh_changed_signals(spark, input_dir, output_dir)
        stored_df = Outputs(spark, output_dir).table("stored_signals").read()
        signals = [row.signal for row in stored_df.orderBy("holding_seq").collect()]
        return changes_df.drop("holding_seq", "client_id").collect(), signals

    assert apply_delivery(1, "A,Negative,3") == (
        [("A", "Hold", "Sell")],
        ["Sell", "Hold", None],
    )
    assert apply_delivery(2, "A,Positive,1") == ([], ["Hold", "Hold", None])


@pytest.mark.parametrize(
    "job, table",
    [
        (maintenance.revalue_holdings, "stored_holdings"),
        (maintenance.refresh_changed_signals, "stored_signals"),
    ],
)
def test_rerun_after_lot_inserts_updates_and_deletes_matches_full_rebuild(
    spark, tmp_path, job, table
):
    tables = {
        "forecasts": with_seq(
            [("A", 1, 1, 1, 1, "Up", 1), ("B", 1, 1, 1, 1, "Down", 1)]
        ),
        "market_quotes": [(1, "A", at("2024-01-29"), 5, 5)],
    }
    before = [(1, "C", "A", 2, 1, 2), (2, "C", "A", 1, 1, 1), (3, "C", "A", 1, 1, 1)]
    after = [(1, "C", "A", 9, 1, 9), (3, "C", "B", 1, 1, 1), (4, "D", "A", 1, 1, 1)]

    def run_and_read(lots, input_dir, output_dir):
        job(
            spark,
            write_tables(tmp_path / input_dir, holdings=lots, **tables),
            str(tmp_path / output_dir),
        )
        return Outputs(spark, str(tmp_path / output_dir)).table(table).read()

    run_and_read(before, "before", "kept")
    assert_same_rows(
        run_and_read(after, "after", "kept"), run_and_read(after, "again", "fresh")
    )


def test_upserted_forecast_changes_hold_to_sell_for_catalog_holdings(spark, tmp_path):
    spark.sql("CREATE DATABASE books")
    lot_sql = "'C' AS client_id, 'A' AS ticker, 1D AS units, 1D AS unit_price, 1D AS market_value"
    spark.sql(f"SELECT {lot_sql}").write.saveAsTable("books.holdings")
    header = "Ticker,Day_0,Day_30,Day_90,Day_180,Trend_180,Volatile"
    input_dir = write_tables(
        tmp_path / "in",
        client_profiles=[(1, "C", None, 1)],
        candidates=[(1, "C", "UNQUOTED", "Up", 1, 1, 1, 1, None, "Not")],
        forecasts=[(1, "A", 5, 6, 7, 8, "Up", 1)],
        market_quotes=[(1, "A", at("2024-01-29"), 5, 5)],
        requests=[(1, "C", None, 100, 1, at("2024-01-30"))],
        csv_lines=make_csv_line_rows(
            "forecasts/2024-01-30/a.csv", header, "A,5,4,3,2,Down,1"
        ),
    )

    def get_recommendations(**options):
        df = advice.recommendations(spark, input_dir, database="books", **options)
        return df.select("predicted_price", "recommendation").collect()

    maintenance.upsert_forecasts(spark, input_dir, str(tmp_path / "stored"))
    assert get_recommendations() == [(6, "Hold")]
    assert get_recommendations(stored_dir=str(tmp_path / "stored")) == [(4, "Sell")]


def test_corrected_file_overwrites_previously_loaded_values(spark, tmp_path):
    headers = {
        "candidates": "Client_ID,Ticker,Trend_180,Day_30,Day_90,Day_180,volatile,Sentiment,Buy/Not",
        "forecasts": "Ticker,Day_0,Day_30,Day_90,Day_180,Trend_180,Volatile",
    }
    for price in (9, 2):
        input_dir = write_tables(
            tmp_path / f"in{price}",
            client_profiles=[(1, "C", None, 1)],
            market_quotes=[(1, "A", at("2024-01-29"), 5, 5)],
            requests=[(1, "C", None, 100, 1, at("2024-01-30"))],
            csv_lines=[
                *make_csv_line_rows(
                    "candidates/1/a",
                    headers["candidates"],
                    f"C,A,Up,{price},1,1,1,,Buy",
                ),
                *make_csv_line_rows(
                    "forecasts/1/a", headers["forecasts"], f"A,1,{price},1,1,Up,1"
                ),
                *make_csv_line_rows(
                    "prices/1/a", "Date,A", ",Close", f"2024-01-02,{price}"
                ),
            ],
        )
        advice_df = maintenance.advise_from_deliveries(
            spark, input_dir, str(tmp_path / "out")
        )
    assert advice_df.select(
        "predicted_price", "target_aum", "last_price"
    ).collect() == [(2, 200, 2)]

"""Streams give the batch answer whatever the arrival order, the batching, and the restarts."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from foliomill.sources.schemas import SCHEMAS, SchemaError
from foliomill.sources.tables import Outputs, Table
from foliomill.streaming import quotes, requests
from foliomill.streaming.runner import Refresh
from tests.compare import assert_matches_sql
from tests.made_up import at, with_seq, make_edge_case_tables, write_rows, write_tables
from tests.statements import SQL_BY_JOB, job_name

STREAMED_TABLES = ("market_quotes", "requests")
STREAMING_JOBS = [job for job in SQL_BY_JOB if job.__name__.startswith("stream_")]


class StreamingInputFolder:
    """An input folder in which the streamed tables grow file by file."""

    def __init__(self, root, **tables):
        self.root, self.files = root / "in", 0
        self.inputs = str(self.root)
        self.output = str(root / "out")
        for name in SCHEMAS:
            if name in STREAMED_TABLES:
                (self.root / f"{name}.parquet").mkdir(parents=True)
            else:
                write_rows(self.root / f"{name}.parquet", name, tables.get(name, []))

    def add(self, name, rows):
        self.files += 1
        draft = self.root / f"draft{self.files}"
        write_rows(draft, name, rows)
        draft.rename(self.root / f"{name}.parquet" / f"{self.files}.parquet")


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_shuffled_batches_with_stops_give_the_whole_result(
    spark, folders, side_by_side, with_stops, tmp_path, job
):
    def check(job):
        tables = make_edge_case_tables()
        arrivals = StreamingInputFolder(tmp_path / job.__name__, **tables)

        def run():
            return job(
                spark, arrivals.inputs, arrivals.output, Refresh(files_per_batch=1)
            )

        for name in STREAMED_TABLES:
            arrivals.add(name, tables[name][0::3])
        run()
        for name in STREAMED_TABLES:
            arrivals.add(name, tables[name][1::3])
            arrivals.add(name, tables[name][2::3])
        assert_matches_sql(
            with_stops(run, arrivals.output), folders["odd"], SQL_BY_JOB[job]
        )

    side_by_side(check)


def test_a_late_quote_joins_two_spells_across_midnight(spark, tmp_path):
    arrivals = StreamingInputFolder(tmp_path)

    def spells_after(*moments):
        rows = [
            (arrivals.files * 10 + n, "A", at(text), 1, 1)
            for n, text in enumerate(moments)
        ]
        arrivals.add("market_quotes", rows)
        spells = quotes.stream_quote_spells(spark, arrivals.inputs, arrivals.output)
        return [row.quote_count for row in spells.orderBy("first_ts").collect()]

    assert spells_after("2024-01-20 10:00", "2024-01-29 23:40", "2024-01-30 00:40") == [
        1,
        1,
        1,
    ]
    assert spells_after("2024-01-30 00:10") == [1, 3]


def test_a_buy_is_filled_whichever_side_comes_first_and_by_the_earliest_quote(
    spark, tmp_path
):
    arrivals = StreamingInputFolder(
        tmp_path,
        client_profiles=[(1, "C", None, 1)],
        candidates=[(1, "C", "A", "Up", 1, 1, 1, 1, None, "Buy")],
    )

    def fills():
        filled = requests.stream_buy_fills(spark, arrivals.inputs, arrivals.output)
        return dict(filled.select("request_id", "quote_seq").collect())

    arrivals.add("market_quotes", [(1, "A", at("2024-01-30 00:02"), 5, 5)])
    assert fills() == {}
    asked = [
        ("C", None, 100, 1, at(moment))
        for moment in ("2024-01-29 23:58", "2024-01-29 23:57")
    ]
    arrivals.add("requests", with_seq(asked))
    assert fills() == {1: 1}
    arrivals.add("market_quotes", [(2, "A", at("2024-01-30 00:01"), 5, 5)])
    assert fills() == {1: 2, 2: 2}


def test_a_resent_request_is_answered_once(spark, tmp_path):
    arrivals = StreamingInputFolder(
        tmp_path,
        client_profiles=[(1, "C", None, 1)],
        candidates=[(1, "C", "A", "Up", 1, 1, 1, 1, None, "Buy")],
    )
    arrivals.add("market_quotes", [(1, "A", at("2024-01-29"), 5, 5)])
    forms = with_seq(
        (client, None, 100, 1, at("2024-01-30")) for client in ("C", "X", "C")
    )
    for sent in (forms[:2], forms):
        arrivals.add("requests", sent)
        requests.stream_request_advice(spark, arrivals.inputs, arrivals.output)

    def requests_in(name):
        rows = Outputs(spark, arrivals.output).table(name).read().collect()
        return sorted(row.request_id for row in rows)

    assert requests_in("live_answers") == [1, 2, 3]
    assert (
        requests_in("live_recommendations")
        == requests_in("live_target_portfolio")
        == [1, 3]
    )
    assert requests_in("live_unserved_requests") == [2]


def test_unpriced_quotes_are_quarantined_once(spark, tmp_path):
    arrivals = StreamingInputFolder(tmp_path)
    rows = [(1, "A", at("2024-01-29"), 0, None), (2, "A", at("2024-01-29"), -1, 4)]
    for _ in range(2):
        arrivals.add("market_quotes", rows * 2)
        archive = quotes.stream_quote_archive(spark, arrivals.inputs, arrivals.output)
    assert archive.select("seq", "close_price", "adj_close").collect() == [(2, None, 4)]
    quarantine = Outputs(spark, arrivals.output).table("unpriced_quotes").read()
    assert quarantine.select("seq", "close_price").collect() == [(1, 0)]


def test_live_totals_start_from_the_stored_values(spark, tmp_path):
    arrivals = StreamingInputFolder(tmp_path, holdings=[(1, "C", "A", 2, 10, 20)])
    totals = quotes.stream_live_aum(spark, arrivals.inputs, arrivals.output)
    assert totals.collect() == [("C", 0, 1, 20)]


def test_a_followed_stream_picks_up_files_until_it_is_stopped(spark, tmp_path):
    arrivals = StreamingInputFolder(tmp_path)
    snapshot = Outputs(spark, arrivals.output).table("live_quote_snapshot")
    arguments = (
        spark,
        arrivals.inputs,
        arrivals.output,
        Refresh(follow=True, interval="1 second"),
    )
    following = threading.Thread(target=quotes.stream_quote_snapshot, args=arguments)
    following.start()
    try:
        for price in (1, 2):
            arrivals.add(
                "market_quotes", [(price, "A", at("2024-01-29"), price, price)]
            )
            deadline = time.monotonic() + 120
            while not (
                snapshot.exists() and snapshot.read().first().market_price == price
            ):
                assert following.is_alive() and time.monotonic() < deadline
                time.sleep(0.3)
    finally:
        for stream in spark.streams.active:
            stream.processAllAvailable()
            stream.stop()
        following.join()


def test_a_stream_refuses_files_that_lack_a_column(spark, tmp_path):
    inputs = write_tables(tmp_path)
    write_rows(tmp_path / "market_quotes.parquet", "sentiment", [])
    with pytest.raises(SchemaError, match="market_quotes: required column ts"):
        quotes.stream_quote_snapshot(spark, inputs)


def test_a_ticker_joins_a_followed_board_when_its_first_quote_comes_late(
    spark, tmp_path
):
    arrivals = StreamingInputFolder(
        tmp_path,
        client_profiles=[(1, "C", None, 1)],
        candidates=with_seq(
            ("C", ticker, "Up", 1, 1, 1, 1, None, "Buy") for ticker in "ABZ"
        ),
    )
    arrivals.add("requests", [(1, "C", None, 100, 1, at("2024-01-30"))])
    arguments = (
        spark,
        arrivals.inputs,
        arrivals.output,
        Refresh(follow=True, interval="1 second"),
    )
    early = at("2024-01-29")
    after_as_of = at("2024-01-30 13:00")
    first = [
        (1, "A", early, 5, 5),
        (2, "B", after_as_of, 5, 5),
        (3, "Z", after_as_of, 5, 5),
    ]
    with ThreadPoolExecutor(1) as pool:
        board = pool.submit(quotes.stream_quote_board, *arguments)
        while not (spark.streams.active or board.done()):
            time.sleep(0.2)
        for stream in spark.streams.active:
            for rows in (first, [(4, "B", early, 5, 5)]):
                arrivals.add("market_quotes", rows)
                stream.processAllAvailable()
            stream.stop()
    assert sorted(row.ticker for row in board.result().collect()) == ["A", "B", "B"]


@pytest.mark.parametrize(
    "job, tables",
    [
        (
            quotes.stream_five_minute_bars,
            ["five_minute_bars", "five_minute_bar_quotes"],
        ),
        (quotes.stream_quote_spells, ["quote_spells", "quote_spell_quotes"]),
        (requests.stream_buy_fills, ["buy_fills", "buy_fill_quotes", "buy_fill_buys"]),
    ],
)
def test_a_late_quote_leaves_other_hours_alone(
    spark, tmp_path, monkeypatch, job, tables
):
    arrivals = StreamingInputFolder(
        tmp_path,
        client_profiles=[(1, "C", None, 1)],
        candidates=[(1, "C", "A", "Up", 1, 1, 1, 1, None, "Buy")],
    )
    hours = [f"2024-01-29 {hour}" for hour in (10, 12, 14)]
    arrivals.add(
        "requests", with_seq(("C", None, 1, 1, at(f"{hour}:20")) for hour in hours)
    )
    arrivals.add(
        "market_quotes", with_seq(("A", at(f"{hour}:23"), 5, 5) for hour in hours)
    )
    job(spark, arrivals.inputs, arrivals.output)

    opened, scan = set(), Table._scan

    def recording_scan(table, commit, folders):
        if table.root.name in tables[1:]:
            opened.update(folder[-2:] for folder in folders)
        return scan(table, commit, folders)

    monkeypatch.setattr(Table, "_scan", recording_scan)
    arrivals.add("market_quotes", [(9, "A", at("2024-01-29 12:21"), 6, 6)])
    job(spark, arrivals.inputs, arrivals.output)
    written = {
        folder.name[-2:] for folder in (tmp_path / "out").glob("*/version=*2/*_hour=*")
    }
    assert opened == written == {"12"}

"""Tests for input schema validation, the shared checkpoint folder, and atomic table writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.plans import loading, loading_sql, steps
from foliomill.sources.inputs import read_inputs
from foliomill.sources.schemas import SchemaError, conform_to_schema
from foliomill.sources.tables import Outputs, Table
from foliomill.storage.locations import Location
from foliomill.storage.versions import Versions
from foliomill.storage.workspace import (
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import at

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "odd [path] {a,b}"))


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "day date, n int").coalesce(1)


def collect_numbers(df):
    return sorted(row.n for row in df.collect())


def test_schema_error_lists_all_violations(spark):
    df = spark.sql("SELECT 1L AS seq, 'A' AS ticker, 'high' AS ss_rank")
    expected_message = "sentiment is missing; column ss_rank is string, not int"
    with pytest.raises(SchemaError, match=expected_message):
        conform_to_schema(df, "sentiment")


def test_input_types_are_widened_and_non_finite_values_become_null(spark):
    df = spark.sql(
        "SELECT 'x' AS extra, 1 AS seq, 'A' AS Ticker, DATE'2024-01-29' AS price_date, "
        "explode(CAST(array('NaN', 'Infinity', '-Infinity', '1.5') AS array<float>)) AS price"
    )
    prices_df = conform_to_schema(df, "prices")
    assert [dtype for _, dtype in prices_df.dtypes] == [
        "bigint",
        "string",
        "date",
        "double",
    ]
    assert [row.price for row in prices_df.collect()] == [None, None, None, 1.5]


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    quote_columns = "1 AS seq, 'A' AS ticker, TIMESTAMP_NTZ'2024-01-29 23:30:00' AS ts"
    df = spark.sql(f"SELECT {quote_columns}, 1d AS close_price, 1d AS adj_close")
    df.write.parquet(str(tmp_path / "market_quotes.parquet"))
    quotes_df = read_inputs(spark, str(tmp_path)).market_quotes
    assert (
        quotes_df.select(F.unix_seconds("ts")).first()[0]
        == at("2024-01-29 23:30").timestamp()
    )


def test_scan_sql_supports_ctes_and_leaves_no_temp_views(spark, folders):
    query = "WITH own AS (SELECT '{x}' AS mark FROM Forecasts) SELECT DISTINCT mark FROM own;"
    assert steps.scan_sql(spark, folders["odd"], query).collect() == [("{x}",)]
    assert not spark.catalog.tableExists("forecasts")


def test_positions_can_be_loaded_from_a_catalog(spark, folders):
    spark.sql("CREATE DATABASE warehouse")
    for name in ("client_profiles", "holdings"):
        read_inputs(spark, folders["odd"]).table(name).write.saveAsTable(
            f"warehouse.{name}"
        )
    positions_df = loading.load_client_positions(
        spark, folders["empty"], database="warehouse"
    )
    assert_matches_sql(positions_df, folders["odd"], loading_sql.CLIENT_POSITIONS)


def test_intermediate_tables_are_written_to_the_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cleanup_deletes_only_short_lived_tables(spark):
    retained_files = materialize(spark.range(3)).inputFiles()
    with short_lived_tables():
        temp_files = run_concurrently(
            spark, *[lambda: materialize(spark.range(3)).inputFiles()[0]] * 2
        )
    assert Location(spark, retained_files[0]).exists()
    assert not any(Location(spark, path).exists() for path in temp_files)


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_previous_version(spark, outputs):
    table = outputs.table("t")
    assert not table.exists()
    table.replace(make_dated_df(spark, (MONDAY, 1)))
    previous_df = table.read()
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("boom")).otherwise(1)
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df.toDF("n"))
    assert collect_numbers(table.read()) == [1]
    table.replace(make_dated_df(spark, (MONDAY, 2)))
    assert (collect_numbers(previous_df), collect_numbers(table.read())) == ([1], [2])


def test_partitions_are_overwritten_appended_and_cleared_independently(spark, outputs):
    table = outputs.table("t", partition_by="day")
    table.replace(make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace(make_dated_df(spark, (TUESDAY, 3)), partitions=[TUESDAY])
    table.append_new(make_dated_df(spark, (TUESDAY, 3), (TUESDAY, 4)), ["n"])
    assert sorted(table.read().collect()) == [(MONDAY, 1), (TUESDAY, 3), (TUESDAY, 4)]
    assert collect_numbers(table.read([MONDAY])) == [1]
    assert table.obsolete_folders() == []
    table.replace(make_dated_df(spark), partitions=[MONDAY])
    assert table.partitions() == {"2024-01-30"}
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "version=000000001"
    ]


def test_concurrent_write_conflict_raises_instead_of_losing_rows(
    spark, outputs, monkeypatch
):
    slow_writer = outputs.table("t")
    original_save = Table._save

    def save_with_concurrent_append(df, folder):
        result = original_save(slow_writer, df, folder)
        outputs.table("t").append(make_dated_df(spark, (MONDAY, 2)))
        return result

    monkeypatch.setattr(slow_writer, "_save", save_with_concurrent_append)
    with pytest.raises(RuntimeError, match="Another writer"):
        slow_writer.append(make_dated_df(spark, (MONDAY, 1)))
    assert collect_numbers(slow_writer.read()) == [2]


def test_append_is_idempotent_for_replayed_batches(spark, outputs):
    table = outputs.table("t")
    for batch_id in (0, 0, 1, 1):
        table.append(make_dated_df(spark, (MONDAY, batch_id)), batch_id)
    assert (
        collect_numbers(table.read()),
        collect_numbers(table.read_last_write()),
    ) == ([0, 1], [1])


def test_repeated_appends_trigger_compaction(spark, outputs, monkeypatch):
    monkeypatch.setattr("foliomill.sources.tables.FOLDERS_PER_COMPACTION", 2)
    table = outputs.table("t", partition_by="day")
    for batch_id in range(9):
        for _ in range(2):
            table.append(make_dated_df(spark, (MONDAY, batch_id)), batch_id)
    assert (
        collect_numbers(table.read()),
        collect_numbers(table.read_last_write()),
    ) == ([*range(9)], [8])
    assert len(table.read().inputFiles()) == 2


def test_seq_is_optional_only_when_lookup_keys_are_unique(spark):
    df = spark.sql(
        "SELECT explode(array('A', 'B')) AS ticker, 'Up' AS sentiment, 1 AS ss_rank"
    )
    assert conform_to_schema(df, "sentiment").select("seq").distinct().count() == 2
    with pytest.raises(
        SchemaError, match="seq is required, since rows repeat in ticker"
    ):
        conform_to_schema(df.union(df), "sentiment")


def test_csv_round_trip_is_lossless(spark, outputs):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NA",
        "null",
        '"',
        'a,"b"',
        "two\nlines",
        "back\\",
        "#x",
        " é",
    ]
    ts = at("2024-01-29 23:59:59.000001")
    df = spark.createDataFrame(
        [(text, i / 3 if i else None, ts, i % 2 == 0) for i, text in enumerate(texts)],
        "text string, number double, ts timestamp, flag boolean",
    )
    assert_same_rows(outputs.publish("t", df, file_format="csv"), df)


def test_unsupported_formats_and_unpublished_table_reads_raise(outputs):
    with pytest.raises(ValueError, match="parquet or csv"):
        outputs.table("t", file_format="xlsx")
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        outputs.table("t").read()


def test_writer_lists_versions_once_and_detects_commits_from_other_writers(
    spark, tmp_path, monkeypatch
):
    list_calls = []
    original_names_descending = Location.names_descending

    def record_list_call(location, prefix):
        list_calls.append(prefix)
        return original_names_descending(location, prefix)

    monkeypatch.setattr(Location, "names_descending", record_list_call)
    root = Location(spark, str(tmp_path))
    writer = Versions(root)
    other_writer = Versions(root)
    for batch_id in range(5):
        writer.commit(writer.next_folder(), batch=batch_id)
        assert writer.current().details == {"batch": batch_id}
    assert len(list_calls) == 1
    other_writer.commit(other_writer.next_folder(), batch="other")
    assert writer.current().details == {"batch": "other"}


def test_current_version_lookup_skips_uncommitted_and_expired_versions(spark, tmp_path):
    store = Versions(Location(spark, str(tmp_path)))
    store.commit(store.root / "version=000000001", batch=1)
    (tmp_path / "version=000000005").mkdir()
    (tmp_path / store.next_folder().name).mkdir()
    assert store.unfinished().name == "version=000000006"
    assert store.current().details == {"batch": 1}

"""Test CSV splitting, type parsing, loading and quarantining. All malformed lines are synthetic."""

import itertools
from datetime import date

from pyspark.sql import functions as F

from foliomill.functions import csv_text
from foliomill.plans import loading
from foliomill.sources.csv_files import read_csv_lines, write_csv_lines
from foliomill.sources.inferred import read_csv
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.locations import Location
from tests.made_up import make_csv_line_rows, write_tables


def reference_split_line(line):
    """Split a line per RFC 4180, one character at a time. Return None for invalid quoting."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def parse_texts(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(line)
        for size in range(8)
        for line in itertools.product('é ,"', repeat=size)
    ]
    assert parse_texts(spark, csv_text.split_fields, lines) == {
        x: reference_split_line(x) for x in lines
    }


def test_split_fields_handles_very_long_lines(spark):
    lines = ['1,"' + 'a "" b, ' * 50_000 + '",2', ",".join(['"x"'] * 50_000)]
    assert parse_texts(spark, csv_text.split_fields, lines) == {
        x: reference_split_line(x) for x in lines
    }


def test_as_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, "-1.50": -1.5, "+.5": 0.5, "3.": 3, "2E3": 2000, "1e-999": 0}
    valid["1" + "0" * 40] = 1e40
    invalid = [
        "",
        ".",
        "-",
        " 1",
        "1 ",
        "1\n",
        "1d",
        "0x10",
        "1,2",
        "Infinity",
        "1e999",
        "9" * 400,
    ]
    assert parse_texts(
        spark, csv_text.as_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_as_whole_number_accepts_only_32_bit_integers(spark):
    valid = {"2": 2, "2.0": 2, "-2147483648": -(2**31), "1e2": 100}
    invalid = ["2.5", "2147483648", "1e999", "two"]
    assert parse_texts(
        spark, csv_text.as_whole_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_as_date_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29T00:00",
        "2024",
        "0000-01-01",
    ]
    assert parse_texts(
        spark, csv_text.as_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_wide_file_load_skips_filler_row_and_keeps_null_cells(spark, tmp_path):
    lines = make_csv_line_rows(
        "prices/d/a.csv",
        ",A.B,Date,C,A.B",
        "",
        "0,1,2024-01-01,1,1",
        "1,NA,2024-01-02,2.5,9",
        "2,3,2024-01-32,3,3",
        "3,4,2024-01-04,4",
    )
    output_dir = str(tmp_path / "out")
    loaded_df = loading.load_price_files(
        spark, write_tables(tmp_path, csv_lines=lines), output_dir
    )
    assert sorted(loaded_df.drop("file_name").collect()) == [
        (4, "A.B", date(2024, 1, 2), None),
        (4, "C", date(2024, 1, 2), 2.5),
    ]
    rejected_df = Outputs(spark, output_dir).table("rejected_csv_lines").read()
    assert dict(rejected_df.select("line_no", "reason").collect()) == {
        5: "bad_date",
        6: "malformed",
    }


def test_incremental_loads_ingest_each_line_once(spark, tmp_path):
    header = "Ticker,Sentiment,ss_rank"
    first = make_csv_line_rows(
        "sentiment/1/a.csv", header, "A,Positive,1", "A,Positive,1", "B,,x"
    )
    second = make_csv_line_rows("sentiment/2/a.csv", header, "C,NA,2.0", "D")
    output_dir = str(tmp_path / "out")
    for run, lines in enumerate([first, first + second, second]):
        input_dir = write_tables(tmp_path / f"run{run}", csv_lines=lines)
        loaded_df = loading.load_sentiment_files(spark, input_dir, output_dir)
    assert sorted(row.ticker for row in loaded_df.collect()) == ["A", "A", "C"]
    rejected_df = (
        Outputs(spark, output_dir).table("rejected_csv_lines").read(["sentiment"])
    )
    assert sorted(row.line_text for row in rejected_df.collect()) == ["B,,x", "D"]


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    large_file_lines = [f"T{n},é" if n % 50 else "" for n in range(1, 3000)]
    files = {
        "sentiment/2024-01-16/big file+1.csv": large_file_lines,
        "prices/2024-01-30/small.csv": ["Date,A", "2024-01-02,1"],
        "prices/loose.CSV": ["Date,B"],
        "prices/2024-01-30/deep/er/notes.txt": ["no CSV at all"],
    }
    for name, lines in files.items():
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    actual = read_inputs(spark, str(tmp_path)).csv_lines.collect()
    assert sorted(actual) == sorted(
        row for name in files for row in make_csv_line_rows(name, *files[name])
    )


def test_corrected_file_overwrites_its_loaded_and_rejected_rows(spark, tmp_path):
    header = "Ticker,Sentiment,ss_rank"
    output_dir = str(tmp_path / "out")
    unchanged_rows = make_csv_line_rows(
        "sentiment/1/other.csv", header, "C,Neutral,2", "D"
    )
    for run, lines in enumerate([("A,Positive,1", "B,,x"), ("A,Negative,3", "B,,2")]):
        input_rows = unchanged_rows + make_csv_line_rows(
            "sentiment/1/a.csv", header, *lines
        )
        input_dir = write_tables(tmp_path / f"run{run}", csv_lines=input_rows)
        loaded_df = loading.load_sentiment_files(spark, input_dir, output_dir)
    assert sorted(loaded_df.select("ticker", "ss_rank").collect()) == [
        ("A", 3),
        ("B", 2),
        ("C", 2),
    ]
    rejected_df = Outputs(spark, output_dir).table("rejected_csv_lines").read()
    assert rejected_df.select("line_text").collect() == [("D",)]


def test_lines_are_written_verbatim(spark, tmp_path):
    texts = ["#7,a,Buy", '"quoted, field",', "", " padded ", "\x1e\x1f"]
    lines_df = spark.createDataFrame(
        make_csv_line_rows("f", *texts), ["file", "line_no", "line_text"]
    )
    location = Location(spark, str(tmp_path / "odd [path] 100%"))
    write_csv_lines(lines_df, location, "file")
    actual = read_csv_lines(location).orderBy("line_no").collect()
    assert [row.line_text for row in actual] == texts
    assert actual[0].file_name.startswith("file=f/") and actual[0].file_name.endswith(
        ".csv"
    )


def test_reads_arbitrary_file_by_uri_with_inferred_schema(spark, tmp_path):
    path = tmp_path / "some export.txt"
    path.write_text(
        f",code,a.b,Code,huge,blank\n007,007,1,x,{2**63},NA\nshort\n+8,b,2.5,,1,\n"
    )
    parsed_df, malformed_df = read_csv(spark, f"file://{path}")
    assert parsed_df.columns == ["_1", "code", "a.b", "Code_4", "huge", "blank"]
    expected = [(7, "007", 1.0, "x", str(2**63), None), (8, "b", 2.5, None, "1", None)]
    assert sorted(parsed_df.collect()) == expected
    assert malformed_df.collect() == [("some export.txt", 3, "malformed", "short")]

    (tmp_path / "bad.csv").write_text('a"b\n1\n')
    output_dir = str(tmp_path / "_out")
    assert (
        loading.load_inferred_csv(spark, "unused", output_dir, str(tmp_path)).count()
        == 12
    )
    rejected_df = Outputs(spark, output_dir).table("unusable_csv_lines").read()
    assert dict(rejected_df.select("reason", "line_no").collect()) == {
        "malformed": 3,
        "malformed_header": 1,
    }

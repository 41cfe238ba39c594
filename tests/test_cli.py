"""Test the command-line interface."""

import pytest

from foliomill.cli import discover_jobs, main
from foliomill.sources.tables import Outputs


@pytest.fixture
def run(spark, folders, monkeypatch):
    monkeypatch.setattr("foliomill.cli.build_session", lambda: spark)
    return lambda job, *options: main([job, "--input-dir", folders["odd"], *options])


def test_help_is_available_for_every_job(capsys):
    for argv in [["--help"], *([name, "--help"] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            main(argv)
    assert "--horizon-months" in capsys.readouterr().out


def test_prints_report_without_output_dir(run, capsys):
    run("top_buy_candidates", "--count", "1")
    assert "expected_gain" in capsys.readouterr().out


def test_publishes_report_under_job_name(spark, run, tmp_path):
    run("quote_range", "--as-of", "2024-01-29T08:00:00Z", "--output-dir", str(tmp_path))
    published_df = Outputs(spark, str(tmp_path)).table("quote_range").read()
    assert published_df.select("start_date").distinct().collect() == [("2024-01-28",)]


def test_streaming_job_accepts_refresh_options(spark, run, tmp_path):
    run(
        "stream_quote_snapshot", "--files-per-batch", "1", "--output-dir", str(tmp_path)
    )
    assert Outputs(spark, str(tmp_path)).table("live_quote_snapshot").read().count() > 0

"""Check that every job with an exact result matches its reference SQL query."""

from pathlib import Path

import pytest

from foliomill.cli import discover_jobs
from tests.compare import assert_same_rows, run_query
from tests.statements import SQL_BY_JOB, job_name

DOCUMENTED_COLUMNS = (
    (Path(__file__).parents[1] / "docs" / "columns.md").read_text().splitlines()
)


def assert_documented(job, result_df):
    columns = ", ".join(f"`{name}` {dtype}" for name, dtype in result_df.dtypes)
    assert f"| `{job_name(job)}` | {columns} |" in DOCUMENTED_COLUMNS


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_sql(spark, folders, side_by_side, job, tables):
    def check(job, tables):
        expected = run_query(folders[tables], SQL_BY_JOB[job])
        assert (
            expected.num_rows or tables == "empty"
        ), "the inputs give the job nothing to do"
        result_df = job(spark, folders[tables])
        assert_same_rows(result_df, expected)
        assert_documented(job, result_df)

    side_by_side(check)


@pytest.mark.parametrize(
    "job",
    [job for job in discover_jobs().values() if job not in SQL_BY_JOB],
    ids=job_name,
)
def test_estimates_and_models_return_no_rows_for_empty_inputs(
    spark, folders, side_by_side, job
):
    def check(job):
        result_df = job(spark, folders["empty"])
        assert result_df.collect() == []
        assert_documented(job, result_df)

    side_by_side(check)

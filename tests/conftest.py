"""The Spark session, the input folders, and ways to run and to interrupt jobs."""

import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import product
from pathlib import Path

import pytest

from foliomill.cli import discover_jobs
from foliomill.session import build_session
from foliomill.storage.versions import Versions
from foliomill.storage.workspace import materialize
from tests.made_up import make_edge_case_tables, write_tables
from tests.statements import SQL_BY_JOB


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session. Its time zone is far from UTC, which must not change any result."""
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs finish sooner without the optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(scratch / "shared"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Input folders by name: the sample tables, made-up odd rows, and tables without rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def finished(spark, folders, tmp_path_factory):
    """A function that gives the rows and the output folder of a job whose result is not fixed."""
    root = tmp_path_factory.mktemp("finished")

    def run(job, tables):
        output = str(root / tables / job.__name__)
        options = (
            {"output_dir": output} if "output_dir" in signature(job).parameters else {}
        )
        return materialize(job(spark, folders[tables], **options)), output

    cases = list(
        product(set(discover_jobs().values()) - set(SQL_BY_JOB), ["odd", "sample"])
    )
    with ThreadPoolExecutor(6) as pool:
        runs = {case: pool.submit(run, *case) for case in cases}
    return lambda job, tables: runs[job, tables].result()


@pytest.fixture
def settings(spark):
    """A function that changes session settings until the end of the test."""
    original = {}

    def change(values):
        for key, value in values.items():
            original.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield change
    for key, value in original.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def finished_cases():
    """The outcome of every case that ``side_by_side`` has run."""
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """A function that runs a check on all selected cases of a parametrized test at once.

    Small Spark jobs spend most of their time planning on one core, so this saves minutes. The check
    is called with a case's parameters, and each case still passes or fails by itself.
    """

    def run(check):
        if request.node not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    finished_cases[case] = pool.submit(check, **case.callspec.params)
        finished_cases[request.node].result()

    return run


@pytest.fixture
def with_stops(monkeypatch):
    """A function that restarts a job until it ends, stopping it after each table it commits."""
    commit = Versions.commit
    watched = set()
    stopped_at = set()

    def commit_then_stop(folder, **details):
        commit(folder, **details)
        table = str(folder).rpartition("/")[0]
        if table not in stopped_at and any(
            f"{root}/" in table for root in list(watched)
        ):
            stopped_at.add(table)
            raise InterruptedError("stopped by the test")

    def run(job, output_dir):
        watched.add(output_dir)
        try:
            while True:
                try:
                    return job()
                except Exception as error:
                    if "stopped by the test" not in str(error):
                        raise
        finally:
            watched.discard(output_dir)

    monkeypatch.setattr(Versions, "commit", staticmethod(commit_then_stop))
    return run

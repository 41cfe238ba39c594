"""Fixtures for locating the sample corpus and querying it with DuckDB."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def sample(folders):
    """Return the directory containing the sample tables."""
    return folders["sample"]


@pytest.fixture(scope="session")
def sql(sample):
    """Yield a function that runs a DuckDB query against the sample corpus."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample}/{name}.parquet").to_view(name)
        yield lambda query: connection.sql(query).to_arrow_table()

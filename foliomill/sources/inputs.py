"""A job's input tables, each loaded lazily and validated against its schema."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from foliomill.distributed.joins import semi_join
from foliomill.distributed.together import run_concurrently
from foliomill.sources.csv_files import read_csv_lines
from foliomill.sources.schemas import SCHEMAS, conform_to_schema
from foliomill.storage.locations import Location

MOST_REQUESTS_TO_BROADCAST = 100_000
MOST_TICKERS_IN_A_FILTER = 2000

_CLIENT_TABLES = {name for name, columns in SCHEMAS.items() if "client_id" in columns}
_MARKET_DATA_TABLES = {"forecasts", "sentiment", "market_quotes"}


def get_table_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Return a table's location in the input folder: one Parquet file, or a folder of them."""
    return Location(spark, f"{folder}/{name}.parquet")


class Inputs:
    """Exposes the declared input tables as attributes, such as ``inputs.holdings``."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table named {name}")
        return self.table(name)

    def with_tables(self, **overrides: DataFrame) -> Inputs:
        """Return these inputs with some tables overridden by DataFrames of the same schema."""
        return Inputs(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def of_client(self, client_id: str) -> Inputs:
        """Filter the inputs to one client's rows and its tickers' forecasts, sentiment and quotes.

        Both filters are pushed down to the scans, unless there are too many tickers for an IN list.
        """
        inputs = self._narrowed(lambda df: df.where(F.col("client_id") == client_id))
        tickers = (
            inputs.holdings.select("ticker")
            .union(inputs.candidates.select("ticker"))
            .distinct()
        )
        ticker_list = [row.ticker for row in tickers.take(MOST_TICKERS_IN_A_FILTER + 1)]
        if len(ticker_list) > MOST_TICKERS_IN_A_FILTER:
            return inputs._narrowed(
                lambda df: semi_join(df, tickers, "ticker"), _MARKET_DATA_TABLES
            )
        return inputs._narrowed(
            lambda df: df.where(F.col("ticker").isin(ticker_list)), _MARKET_DATA_TABLES
        )

    def of_requests(self, requests: DataFrame) -> Inputs:
        """Return the inputs for processing a batch of requests.

        If the batch is small enough to broadcast, other clients' rows are filtered out on read
        to avoid shuffling whole tables.
        """
        if requests.count() > MOST_REQUESTS_TO_BROADCAST:
            return self.with_tables(requests=requests)
        client_ids = F.broadcast(requests.select("client_id"))
        filtered_inputs = self._narrowed(
            lambda df: df.join(client_ids, "client_id", "left_semi")
        )
        return filtered_inputs.with_tables(requests=requests)

    def _narrowed(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        names: set[str] = _CLIENT_TABLES,
    ) -> Inputs:
        return Inputs(
            lambda name: (
                filter_fn(self.table(name)) if name in names else self.table(name)
            )
        )


def read_inputs(
    spark: SparkSession,
    folder: str,
    check: Iterable[str] = (),
    database: str | None = None,
) -> Inputs:
    """Return the input tables stored in a folder as ``NAME.parquet``.

    If ``database`` names a database in one of the session's catalogs, its tables take precedence
    over files of the same name. Instead of ``csv_lines.parquet``, the folder may hold the raw CSV
    files under ``deliveries/FEED/``. The tables named in ``check`` are validated eagerly, so that
    a job fails fast if one of them is missing or invalid.
    """
    if database and not spark.catalog.databaseExists(database):
        raise ValueError(f"There is no database named {database}")

    def load_table(name: str) -> DataFrame:
        if database and spark.catalog.tableExists(f"{database}.{name}"):
            return conform_to_schema(spark.read.table(f"{database}.{name}"), name)
        location = get_table_location(spark, folder, name)
        if name == "csv_lines" and not location.exists():
            return read_csv_lines(Location(spark, f"{folder}/deliveries"))
        return conform_to_schema(_read_parquet(location), name)

    inputs = Inputs(load_table)
    run_concurrently(spark, *(partial(inputs.table, name) for name in check))
    return inputs


def _read_parquet(location: Location) -> DataFrame:
    """Read a Parquet table, interpreting timestamps without a time zone as UTC."""
    df = location.spark.read.parquet(location.pattern)
    ntz_columns = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
    if not ntz_columns:
        return df
    schema = StructType()
    for field in df.schema:
        schema.add(
            field.name, TimestampType() if field.name in ntz_columns else field.dataType
        )
    return location.spark.read.schema(schema).parquet(location.pattern)


def run_sql(spark: SparkSession, inputs: Inputs, query: str) -> DataFrame:
    """Run a SQL query that references input tables by name. Only those it mentions are loaded.

    The names are bound as CTEs, so the session's own tables and views are unaffected.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = {name: inputs.table(name) for name in SCHEMAS if name in tokens}
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)

"""Jobs that load warehouse tables and incoming CSV files, and report data quality issues."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foliomill.distributed.together import run_concurrently
from foliomill.operators import audit
from foliomill.sources import feeds
from foliomill.sources.csv_files import read_csv_lines
from foliomill.sources.feeds import Feed
from foliomill.sources.inferred import InferredCsvFiles
from foliomill.sources.inputs import read_inputs, run_sql
from foliomill.sources.tables import Outputs
from foliomill.storage.locations import Location

POSITIONS_QUERY = """
SELECT profile.seq AS profile_seq, lot.seq AS holding_seq, client_id,
       client_name, risk_profile, ticker, units, unit_price, market_value
FROM client_profiles AS profile JOIN holdings AS lot USING (client_id)
"""


def load_client_positions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    query: str = POSITIONS_QUERY,
    database: str | None = None,
) -> DataFrame:
    """Publish the positions table from a SQL query over ``client_profiles`` and ``holdings``.

    If ``database`` is set, the tables are read from the session catalog instead of ``input_dir``.
    """
    positions = run_sql(spark, read_inputs(spark, input_dir, database=database), query)
    return Outputs(spark, output_dir).publish("client_positions", positions)


def load_candidate_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming per-client candidate ticker lists into a typed table.

    Each accepted line becomes a row with its source file name and line number. Columns are
    resolved from each file's header, and lines that fail to parse are quarantined.
    """
    return _load_feed(spark, input_dir, output_dir, feeds.CANDIDATES)


def load_forecast_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming per-ticker forecasts into a typed table.

    Lines are accepted or quarantined as in ``load_candidate_files``. Duplicate tickers are kept;
    ``upsert_forecasts`` deduplicates them.
    """
    return _load_feed(spark, input_dir, output_dir, feeds.FORECASTS)


def load_sentiment_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming per-ticker sentiment into a typed table.

    Lines are accepted or quarantined as in ``load_candidate_files``. Missing labels and ranks
    stay null.
    """
    return _load_feed(spark, input_dir, output_dir, feeds.SENTIMENT)


def load_price_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load wide-format historical price files and unpivot them to one row per cell.

    Tickers come from the header, and the placeholder line after it is skipped. Lines without a
    valid date are rejected, while an unparseable cell only produces a null price.
    """
    return _load_feed(spark, input_dir, output_dir, feeds.PRICES)


def load_forecast_price_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load wide-format forecast price files and unpivot them to one row per cell.

    They are parsed like historical price files, but have no placeholder line to skip.
    """
    return _load_feed(spark, input_dir, output_dir, feeds.FORECAST_PRICES)


def rejected_csv_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected lines of all feeds so that suppliers can resend them.

    Every data line of a feed is either accepted by its loader or listed here with a reason.
    """
    lines = read_inputs(spark, input_dir).csv_lines
    checks = (partial(feeds.check_lines, lines, feed) for feed in feeds.FEEDS)
    return feeds.quarantine_rejected_lines(
        Outputs(spark, output_dir), *run_concurrently(spark, *checks)
    ).read()


def infer_csv_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of every incoming file to detect schema drift.

    Each column gets the narrowest of 'integer', 'number' and 'text' that fits all of its values
    on well-formed lines. The type is null if all values are missing.
    """
    return (
        InferredCsvFiles(read_inputs(spark, input_dir).csv_lines)
        .columns()
        .drop("column_type")
    )


def load_inferred_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load CSV files with any schema as one row per cell, cast to the inferred column type.

    If ``location`` is set, the file or directory at that path or URI is read instead of the feed
    files. Rejected lines and files are published to ``unusable_csv_lines`` with a reason.
    """
    inputs = read_inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    files = InferredCsvFiles(
        read_csv_lines(Location(spark, location)) if location else inputs.csv_lines
    )
    outputs.publish("unusable_csv_lines", files.unusable())
    return outputs.publish("inferred_cells", files.cells())


def input_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the null, duplicate and unmatched join keys that would drop or fan out advice rows.

    The report has one row per table and check, and should be reviewed before an advice run.
    """
    inputs = read_inputs(spark, input_dir)
    report = audit.audit_inputs(
        inputs.client_profiles,
        inputs.holdings,
        inputs.candidates,
        inputs.forecasts,
        inputs.sentiment,
        inputs.market_quotes,
    )
    return Outputs(spark, output_dir).publish("input_audit", report)


def near_miss_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the client IDs and tickers that fail to join only because of case or padding."""
    inputs = read_inputs(spark, input_dir)
    ticker_tables = {"holdings": inputs.holdings, "candidates": inputs.candidates}
    client_tables = {**ticker_tables, "requests": inputs.requests}
    client_near_misses = audit.find_near_miss_keys(
        client_tables, "client_id", inputs.client_profiles
    )
    return client_near_misses.union(
        audit.find_near_miss_keys(ticker_tables, "ticker", inputs.forecasts)
    )


def double_submits(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate requests resubmitted within seconds, to avoid investing twice."""
    return audit.find_double_submits(read_inputs(spark, input_dir).requests)


def _load_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    return feeds.load(
        read_inputs(spark, input_dir).csv_lines, feed, Outputs(spark, output_dir)
    )

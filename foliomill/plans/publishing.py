"""Jobs that publish the complete advice run and wide price sheets for downstream systems."""

import logging
from datetime import datetime
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.functions.clock import DEFAULT_AS_OF, to_utc
from foliomill.operators import prices, sheets
from foliomill.plans.advice_run import RUN_INPUTS, AdviceRun
from foliomill.sources import feeds
from foliomill.sources.csv_files import write_csv_lines
from foliomill.sources.inputs import read_inputs, get_table_location
from foliomill.sources.tables import Outputs
from foliomill.storage.locations import Location
from foliomill.storage.versions import Versions
from foliomill.storage.workspace import materialize

log = logging.getLogger(__name__)

ADVICE_RUN = "advice_run"
# Output groups are written concurrently. Within a group, each output depends on the previous one.
OUTPUT_GROUPS = (
    ("current_portfolio",),
    ("current_aum",),
    ("request_triage",),
    ("recommendations", "quote_board"),
    ("target_portfolio",),
    ("target_aum",),
    ("price_history",),
)

_PARTITION_COLUMNS = {"price_history": "horizon_months"}
_PARAMETERS_FILE = "_parameters.json"


def publish_advice_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Process every request, publish all outputs as one run, and return the run's manifest.

    Readers access the run through ``Outputs.committed("advice_run")`` and see the previous run
    until all outputs are written. An interrupted run resumes and skips its completed outputs,
    unless the inputs or parameters have changed.
    """
    inputs = read_inputs(spark, input_dir, check=RUN_INPUTS)
    locations = (get_table_location(spark, input_dir, name) for name in RUN_INPUTS)
    parameters = {
        "as_of": to_utc(as_of).isoformat(),
        "format": file_format,
        "inputs": {str(location): location.fingerprint() for location in locations},
    }
    version_store = Outputs(spark, output_dir).versions(ADVICE_RUN)
    run_dir = _resume_or_create_run(version_store, parameters)
    outputs = Outputs(spark, str(run_dir))

    run = AdviceRun(inputs, as_of)
    run.prepare()

    def write_group(names: tuple[str, ...]) -> None:
        for name in names:
            table = outputs.table(name, _PARTITION_COLUMNS.get(name), file_format)
            if not table.exists():
                table.replace(getattr(run, name))
            setattr(run, name, table.read())

    run_concurrently(spark, *(partial(write_group, names) for names in OUTPUT_GROUPS))
    entries = (
        _manifest_entry(name, getattr(run, name)) for name in chain(*OUTPUT_GROUPS)
    )
    manifest = outputs.table("manifest", file_format=file_format)
    manifest.create_if_absent(reduce(DataFrame.union, entries))
    version_store.commit(run_dir, **parameters)
    return manifest.read()


def export_wide_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price history as wide CSV sheets of 200 tickers each and return their rows.

    The files use the price feed layout, so the loaders can read them back. Tickers that are not
    valid column headers trigger a warning, and their series are written to the sidecar CSV
    ``unloadable_tickers``.
    """
    series = materialize(
        prices.build_price_series(read_inputs(spark, input_dir).prices)
    )
    sheet_positions = materialize(sheets.assign_sheet_positions(series))
    sheet_rows = materialize(sheets.build_sheet_rows(series, sheet_positions))
    version_store = Outputs(spark, output_dir).versions("price_sheets")
    export_dir = version_store.next_folder()
    write_csv_lines(
        sheets.render_sheet_lines(sheet_rows, sheet_positions),
        export_dir / feeds.PRICES.name,
        "sheet_no",
    )
    unloadable_series = series.where(~sheets.is_loadable(F.col("ticker")))
    sidecar_df = Outputs(spark, str(export_dir)).publish(
        sheets.SIDECAR_FILE, unloadable_series, file_format="csv"
    )
    if count := sidecar_df.select("ticker").distinct().count():
        log.warning(
            "%d tickers cannot head a column; see %s/%s",
            count,
            export_dir,
            sheets.SIDECAR_FILE,
        )
    version_store.commit(export_dir)
    return sheet_rows


def _resume_or_create_run(
    version_store: Versions, parameters: dict[str, Any]
) -> Location:
    uncommitted_dir = version_store.unfinished()
    if uncommitted_dir is not None:
        parameters_file = uncommitted_dir / _PARAMETERS_FILE
        if parameters_file.exists() and parameters_file.read_json() == parameters:
            return uncommitted_dir
    run_dir = version_store.next_folder()
    (run_dir / _PARAMETERS_FILE).create_json(parameters)
    return run_dir


def _manifest_entry(name: str, df: DataFrame) -> DataFrame:
    def count_distinct_or_null(column: str) -> Column:
        return (
            F.count_distinct(column)
            if column in df.columns
            else F.lit(None).cast("bigint")
        )

    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        count_distinct_or_null("client_id").alias("client_count"),
        count_distinct_or_null("ticker").alias("ticker_count"),
    )

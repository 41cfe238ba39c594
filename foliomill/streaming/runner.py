"""Helpers for reading input tables as streams and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foliomill.sources.inputs import read_inputs, get_table_location
from foliomill.sources.schemas import SCHEMAS, conform_to_schema
from foliomill.sources.tables import Table, create_empty_df
from foliomill.storage.workspace import short_lived_tables


@dataclass(frozen=True)
class Refresh:
    """Trigger settings for a streaming query.

    By default the query processes all available files and then stops, which suits a scheduled job.
    With ``follow`` it keeps running and polls for new files once per ``interval``.
    """

    follow: bool = False
    interval: str = "5 minutes"
    files_per_batch: int | None = None


AVAILABLE_NOW = Refresh()


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, refresh: Refresh
) -> DataFrame:
    """Read an input table as a stream with its declared schema, validating any existing files."""
    location = get_table_location(spark, input_dir, table_name)
    if location.size():
        read_inputs(spark, input_dir, check=[table_name])
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )
    reader = spark.readStream.schema(schema)
    if refresh.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", refresh.files_per_batch)
    # The file source requires a directory or a glob, so wrap a single file name in a glob.
    parent_dir, _, file_name = location.pattern.rpartition("/")
    path = location.pattern if location.is_folder() else f"{parent_dir}/{{{file_name}}}"
    return conform_to_schema(reader.parquet(path), table_name)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int | None], None],
    output_table: Table,
    refresh: Refresh,
) -> DataFrame:
    """Call ``process_batch`` on each batch of new or updated rows, then read ``output_table``.

    After a restart, the last batch may be replayed with the same batch ID.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            process_batch(batch, batch_id)

    trigger = (
        {"processingTime": refresh.interval}
        if refresh.follow
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{output_table.root}/_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        process_batch(create_empty_df(stream.sparkSession, stream.schema), None)
    return output_table.read()

"""Read and write CSV files as DataFrames of numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.ordered import with_row_number
from foliomill.storage.locations import Location
from foliomill.storage.workspace import materialize

_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"


def read_csv_lines(location: Location) -> DataFrame:
    """Read a file, or a directory recursively, into ``(file_name, line_no, line_text)`` rows.

    Files are read regardless of extension, and ``file_name`` is the path relative to the directory.
    Only names starting with ``_`` or ``.`` are skipped, as usual in Spark. Large files are split
    across tasks, so lines are ordered by block offset and then by read order within the task.
    """
    root = str(location) if location.is_folder() else str(location).rpartition("/")[0]
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    path, root = (
        F.regexp_replace(uri, _SCHEME_AND_HOST, "") for uri in (path, F.lit(f"{root}/"))
    )
    lines = location.spark.read.text(location.pattern, recursiveFileLookup=True).select(
        F.substr(path, F.length(root) + 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_row_number(
        materialize(lines), ["file_name"], ["block", "read_order"], "position"
    )
    return materialize(
        numbered_lines.selectExpr("file_name", "position + 1 AS line_no", "line_text")
    )


def write_csv_lines(lines: DataFrame, output_dir: Location, partition_col: str) -> None:
    """Write ``line_text`` in ``line_no`` order to a new directory, one file per partition value.

    Each file is written by a single task, so the caller must bound the file sizes.
    """
    sorted_lines = lines.repartition(partition_col).sortWithinPartitions(
        partition_col, "line_no"
    )
    sorted_lines.select(partition_col, "line_text").write.partitionBy(
        partition_col
    ).text(str(output_dir))
    output_dir.change_extensions("*/part-*", ".txt", ".csv")

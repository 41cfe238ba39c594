"""Tiling helpers that balance operations whose cost far exceeds their input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.storage.workspace import materialize

TILE_COLUMNS = ["tile_row", "tile_column"]


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, preventing Spark from coalescing them by size.

    Spark skips this shuffle if ``df`` was just shuffled by the same keys; materialize it first.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def assign_chunks(
    df: DataFrame, group_cols: list[str], id_col: str, chunk_size: int
) -> DataFrame:
    """Hash each group into ``chunks`` buckets of about ``chunk_size`` rows, adding ``chunk``."""
    chunk_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    large_groups_df = materialize(chunk_counts_df.where(F.col("chunks") > 1))
    chunked_df = skew_join(df, large_groups_df, group_cols, "left").fillna(
        1, ["chunks"]
    )
    return chunked_df.withColumn("chunk", F.pmod(F.xxhash64(id_col), "chunks"))


def replicate_to_tiles(
    df: DataFrame, group_cols: list[str], id_col: str, chunk_size: int
) -> DataFrame:
    """Replicate each row to the tiles that pair its chunk with every chunk in its group.

    Any two rows of a group are paired in exactly one tile, one ``on_left`` and the other
    ``on_right``. In diagonal tiles, where a chunk is paired with itself, rows are on both sides.
    A small group is a single tile, and no tile contains more than two chunks.
    """
    chunk = F.col("chunk")
    other_chunk = F.col("other_chunk")
    replicated_df = assign_chunks(df, group_cols, id_col, chunk_size).withColumn(
        "other_chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    return replicated_df.select(
        *df.columns,
        F.least(chunk, other_chunk).alias("tile_row"),
        F.greatest(chunk, other_chunk).alias("tile_column"),
        (chunk <= other_chunk).alias("on_left"),
        (chunk >= other_chunk).alias("on_right"),
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, chunk_size: int
) -> DataFrame:
    """Inner join on a key that is skewed on both sides. Both inputs are read more than once.

    Spark detects skew by input size, so it misses keys with small input but huge output. This join
    assigns each pair of a key's left and right chunks to its own tile.
    """

    def count_chunks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / chunk_size).alias(f"{axis}s"))

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        replicated_df = skew_join(df, grid_sizes_df, key).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        return repartition_by_keys(replicated_df, key, *TILE_COLUMNS)

    grid_sizes_df = materialize(
        count_chunks(left_df, TILE_COLUMNS[0]).join(
            count_chunks(right_df, TILE_COLUMNS[1]), key
        )
    )
    return (
        assign_tiles(left_df, *TILE_COLUMNS)
        .join(assign_tiles(right_df, *reversed(TILE_COLUMNS)), [key, *TILE_COLUMNS])
        .drop(*TILE_COLUMNS)
    )

"""Vector operations on short arrays of doubles (e.g. one per trading day) using Spark built-ins."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.storage.workspace import materialize

# Broadcasts go through the driver, so only small vector tables are broadcast.
LARGEST_BROADCAST_BYTES = 4 * 2**20

# Default number of elements summed per aggregation. Wider blocks are used if they shuffle less.
_BLOCK = 32
# Spark disables whole-stage codegen above 100 columns, including the grouping keys.
_MAX_SUM_AGGREGATES = 96
_BYTES_PER_ELEMENT = 8
_BYTES_PER_KEY = 64
_BYTES_PER_COMPRESSED_ROW = 32
_ROWS_PER_TILE, _TILES_PER_CORE = 5_000_000, 2


def sparse_vector(position: str, value: Column | str) -> Column:
    """Aggregate a group's values into a sparse vector. Positions must be zero-based and unique."""
    entry = F.named_struct(
        F.lit("at"), F.col(position).cast("int"), F.lit("value"), value
    )
    return F.sort_array(F.collect_list(entry))


def dense_vector(
    sparse_col: str, length: Column | int, fill_value: float | None = None
) -> Column:
    """Convert a ``sparse_vector`` column to ``length`` doubles, using ``fill_value`` for gaps."""

    def make_padding(count: Column) -> Column:
        return F.array_repeat(F.lit(fill_value).cast("double"), count)

    def pad_entry(entry: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get(sparse_col, index - 1)["at"], F.lit(-1))
        return F.array_append(
            make_padding(entry["at"] - prev_position - 1), entry["value"]
        )

    padded = F.concat(
        F.flatten(F.transform(sparse_col, pad_entry)),
        make_padding(length - F.element_at(sparse_col, -1)["at"] - 1),
    )
    return F.when(F.size(sparse_col) == length, F.col(sparse_col)["value"]).otherwise(
        padded
    )


def join_and_sum_blocks(
    df: DataFrame,
    vectors_df: DataFrame,
    on: str,
    key: str,
    length: int,
    **sums: tuple[str, str],
) -> DataFrame:
    """Join narrow rows to materialized vectors, unique by ``on``, and sum the vectors per ``key``.

    Each entry in ``sums`` names a weight column in ``df`` and a vector column. Returns one row per
    key and block of elements, with the block's offset in ``start``. Elements past ``length`` are
    null.
    """
    vector_cols = [vector_col for _, vector_col in sums.values()]
    length = max(length, 1)
    vectors_df, n_vectors = vectors_df.select(on, *vector_cols), vectors_df.count()
    if (
        n_vectors * _estimate_vector_bytes(len(vector_cols) * length)
        > LARGEST_BROADCAST_BYTES
    ):
        df = materialize(df)
        sizes = _JoinSizes(df.count(), n_vectors, length, len(vector_cols))
        n_buckets, width = _choose_tiling(
            sizes, df.sparkSession.sparkContext.defaultParallelism
        )
        joined_df = _join_by_tile(df, vectors_df, on, key, sizes, n_buckets, width)
        grouped = joined_df.groupBy("tile", key, "block")
    else:
        width = min(length, _BLOCK)
        blocks_df = F.broadcast(
            _explode_vector_blocks(vectors_df, length, width, vector_cols)
        )
        grouped = (
            df.repartitionByRange(key, on).join(blocks_df, on).groupBy(key, "block")
        )
    sums_df = grouped.agg(
        *(
            _block_sums(*columns, width, "0").alias(name)
            for name, columns in sums.items()
        )
    )
    return sums_df.select(key, (F.col("block") * width).alias("start"), *sums)


class _JoinSizes(NamedTuple):
    """Join statistics: row count, vector count, vector length and number of sums."""

    rows: int
    vectors: int
    length: int
    sums: int


def _choose_tiling(sizes: _JoinSizes, cores: int) -> tuple[int, int]:
    """Choose the number of key buckets and the block width that minimize shuffle size.

    Rows are replicated once per block, and vectors once per bucket. Wider blocks get more buckets,
    until neither a tile's sort input nor its aggregation state exceeds that of the narrowest blocks.
    """

    def count_blocks(width: int) -> int:
        return math.ceil(sizes.length / width)

    def get_min_buckets(width: int) -> int:
        return math.ceil(
            max(
                sizes.rows / _ROWS_PER_TILE,
                _TILES_PER_CORE * cores / count_blocks(width),
            )
        )

    def estimate_replicated_bytes(n_buckets: int, width: int) -> int:
        return min(n_buckets * sizes.vectors, sizes.rows) * _estimate_vector_bytes(
            sizes.sums * width
        )

    def estimate_shuffle_bytes(n_buckets: int, width: int) -> int:
        return count_blocks(width) * (
            sizes.rows * _BYTES_PER_COMPRESSED_ROW
            + estimate_replicated_bytes(n_buckets, width)
        )

    def estimate_sort_bytes(n_buckets: int, width: int) -> float:
        return (
            sizes.rows * _BYTES_PER_KEY + estimate_replicated_bytes(n_buckets, width)
        ) / n_buckets

    def estimate_agg_bytes(n_buckets: int, width: int) -> float:
        return _estimate_vector_bytes(sizes.sums * width) / n_buckets

    min_width = min(sizes.length, _BLOCK)
    max_width = max(_MAX_SUM_AGGREGATES // sizes.sums, _BLOCK)
    tilings = [(get_min_buckets(min_width), min_width)]
    for n_blocks in range(count_blocks(max_width), count_blocks(min_width)):
        width = math.ceil(sizes.length / n_blocks)
        n_buckets = get_min_buckets(width)
        while any(
            estimate(n_buckets, width) > estimate(*tilings[0])
            for estimate in (estimate_sort_bytes, estimate_agg_bytes)
        ):
            n_buckets += 1
        tilings.append((n_buckets, width))
    return min(tilings, key=lambda tiling: estimate_shuffle_bytes(*tiling))


def _estimate_vector_bytes(elements: int) -> int:
    return elements * _BYTES_PER_ELEMENT + _BYTES_PER_KEY


def _join_by_tile(
    df: DataFrame,
    vectors_df: DataFrame,
    on: str,
    key: str,
    sizes: _JoinSizes,
    n_buckets: int,
    width: int,
) -> DataFrame:
    """Join with one task per ``tile``, which pairs a key bucket (``share``) and a vector ``block``.

    A regular join would shuffle a copy of the vector with every row before aggregating. Here each
    vector is shuffled at most once per bucket, then forward-filled to the rows sorted after it.
    """
    vector_cols = vectors_df.drop(on).columns
    n_blocks = math.ceil(sizes.length / width)
    bucketed_df = df.withColumn(
        "share", F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
    )
    n_required_copies = bucketed_df.agg(
        F.approx_count_distinct(F.xxhash64(on, "share"))
    ).first()[0]
    # Looking up each vector's buckets shuffles all vectors once, so only do it if it saves more.
    if n_buckets * sizes.vectors - n_required_copies > sizes.vectors:
        target_buckets_df = bucketed_df.groupBy(on).agg(
            F.collect_set("share").alias("share")
        )
        vector_buckets_df = vectors_df.join(target_buckets_df.hint("shuffle_hash"), on)
    else:
        vector_buckets_df = vectors_df.withColumn(
            "share", F.sequence(F.lit(0), F.lit(n_buckets - 1))
        )
    replicated_df = vector_buckets_df.withColumn("share", F.explode("share"))
    probe_df = bucketed_df.withColumn("is_row", F.lit(True))
    tiles_df = (
        _explode_vector_blocks(replicated_df, sizes.length, width, vector_cols)
        .unionByName(_explode_vector_blocks(probe_df, sizes.length, width, []), True)
        .withColumn("tile", F.col("share") * n_blocks + F.col("block"))
        .drop("share", "block")
        .repartitionById(n_buckets * n_blocks, "tile")
    )
    vector_first_window = Window.partitionBy("tile", on).orderBy(
        F.asc_nulls_first("is_row")
    )
    running_window = vector_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = tiles_df.withColumns(
        {name: F.nth_value(name, 1).over(running_window) for name in vector_cols}
    )
    joined_df = filled_df.where(F.col("is_row") & F.isnotnull(vector_cols[0]))
    return joined_df.withColumn("block", F.col("tile") % n_blocks)


def _explode_vector_blocks(
    df: DataFrame, length: int, width: int, vector_cols: list[str]
) -> DataFrame:
    """Explode each row into one row per ``block``, slicing ``vector_cols`` to that block."""
    slices = {
        name: F.slice(name, F.col("block") * width + 1, width) for name in vector_cols
    }
    block_ids = F.sequence(F.lit(0), F.lit(math.ceil(length / width) - 1))
    return df.withColumn("block", F.explode(block_ids)).withColumns(slices)


def weighted_sums(
    df: DataFrame, keys: list[str], length: int, **sums: tuple[str, str]
) -> DataFrame:
    """Sum vectors element-wise per key. Each entry in ``sums`` names a weight and a vector column.

    Each element gets its own ``sum``, which is partially aggregated before the shuffle and costs
    one hash lookup per row instead of one per element. Long vectors are processed in blocks.
    """
    width = min(max(length, 1), _BLOCK)
    block_sums = [
        _block_sums(*columns, width).alias(name) for name, columns in sums.items()
    ]
    if length <= _BLOCK:
        return df.withColumn("start", F.lit(0)).groupBy(*keys).agg(*block_sums)
    offsets = F.sequence(F.lit(0), F.lit(length - 1), F.lit(_BLOCK))
    blocks_df = (
        df.withColumn("start", F.explode(offsets))
        .groupBy(*keys, "start")
        .agg(*block_sums)
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("start", *sums)))
    collected_df = (
        blocks_df.repartition(*keys).groupBy(*keys).agg(sorted_blocks.alias("blocks"))
    )
    return collected_df.select(
        *keys,
        *(F.slice(F.flatten(f"blocks.{name}"), 1, length).alias(name) for name in sums),
    )


def _block_sums(
    weight_col: str, vector_col: str, width: int, start: str = "start"
) -> Column:
    sums = (
        f"sum(`{weight_col}` * get(`{vector_col}`, {start} + {offset}))"
        for offset in range(width)
    )
    return F.expr(f"array({', '.join(sums)})")


def total(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def integer_array(values: list[int]) -> Column:
    """Build an array literal from one SQL string, since ``lit`` makes a JVM call per element."""
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<int>")

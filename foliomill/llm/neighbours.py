"""Approximate nearest neighbour search over balanced posting lists.

See Chen et al., "SPANN" (2021). Only the centroids and their graph are held in memory. Each vector
is assigned to its nearest posting list, and vectors near a boundary are replicated to a few more. A
query probes the lists whose centroids are within a ratio of the distance to its nearest centroid.
That ratio is calibrated against a brute-force search for a sample of the vectors.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from foliomill.storage.workspace import materialize

# Approximate per-task limits on postings, queries, and vector components on either side.
# Each side of a list is shuffled once per tile of the other, so tiles are as large as memory allows.
TILE_POSTINGS = 2**17
TILE_QUERIES = 2**17
TILE_NUMBERS = 2**23
# Posting lists longer than this have redundant duplicate vectors pruned before the search.
LONG_LIST = 2048

_VECTORS_AT_ONCE, _DISTANCES_AT_ONCE = 1024, 2**21
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLES_PER_LIST = 8
_ROUNDING_TOLERANCE = 1e-12


class PostingIndex(NamedTuple):
    """A vector index. ``postings`` holds each ``vec_id`` and ``vector`` with its assigned ``lists``.

    A search uses a beam width of ``beam`` centroids and probes the lists within ``ratio`` times the
    distance to the nearest centroid.
    """

    postings: DataFrame
    graph: Broadcast
    list_sizes: np.ndarray
    count: int
    beam: int
    ratio: float


def build_index(
    vectors: DataFrame,
    count: int = 10,
    target_recall: float = 0.97,
    list_size: int = 128,
    replicas: int = 6,
    boundary_ratio: float = 1.1,
    sample_rows: int = 2**16,
    sample_components: int = 2**22,
    calibration_queries: int = 200,
) -> PostingIndex:
    """Index each ``embedding``, calibrating for ``target_recall`` of the top ``count`` neighbours.

    The centroids are fitted on a sample of at most ``sample_rows`` vectors and ``sample_components``
    components in total. There is one centroid per ``list_size`` vectors if the sample is large
    enough; longer lists are searched in tiles. Each vector is assigned to up to ``replicas`` lists,
    those within ``boundary_ratio`` times the distance to its nearest centroid.

    Rows are skipped if ``vec_id`` is null, or if the vector is null, is all zeros, differs from the
    most common length, or contains a null or non-finite value. Other columns are ignored. If there
    are no valid rows, the index is empty.
    """
    valid_df = _select_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimensions, total = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.where(F.size("vector") == dimensions)

    sample = _sample_by_id_hash(
        valid_df, total, max(min(sample_rows, sample_components // dimensions), 1)
    )
    points = (
        np.unique(_to_matrix(sample, dimensions), axis=0)
        if total
        else np.ones((1, dimensions))
    )
    n_lists = max(min(total // list_size, len(points) // _SAMPLES_PER_LIST), 1)
    local_graph = CentroidGraph.of(
        fit_balanced_centroids(points, n_lists, np.random.default_rng(0))
    )
    graph = vectors.sparkSession.sparkContext.broadcast(tuple(local_graph))

    def select_replica_lists(_: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return _is_within_distance_ratio(distances, boundary_ratio) & (
            np.arange(distances.shape[1]) < replicas
        )

    postings = materialize(
        _assign_posting_lists(valid_df, graph, 3 * replicas, select_replica_lists)
    )
    index = PostingIndex(
        postings, graph, _count_list_sizes(postings, n_lists), count, 3 * replicas, 1.0
    )
    return _calibrate_index(
        index, sample[:calibration_queries], target_recall, boundary_ratio
    )


def search(index: PostingIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact Euclidean distance, ties go to the smaller id, and self-matches are
    excluded. Queries are validated as in ``build_index``; invalid ones produce no rows. Duplicate
    rows count once, both in the queries and in the index.
    """
    graph = index.graph
    sizes = index.list_sizes
    count = index.count
    ratio = index.ratio
    dimensions = CentroidGraph(*graph.value).centroids.shape[1]

    def select_probe_lists(list_ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
        has_enough = sizes[list_ids] > count
        return _is_within_distance_ratio(distances, ratio) | (
            np.cumsum(has_enough, axis=1) - has_enough == 0
        )

    def search_tile(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        return _find_nearest_in_tile(query_table, posting_table, dimensions, count)

    valid_df = _select_valid_vectors(queries).where(F.size("vector") == dimensions)
    probes = materialize(
        _assign_posting_lists(valid_df, graph, index.beam, select_probe_lists)
    )
    max_tile_vectors = max(TILE_NUMBERS // dimensions, 1)
    tile_rows = (
        _count_list_sizes(probes, len(sizes)) // min(TILE_QUERIES, max_tile_vectors) + 1
    )
    tile_cols = sizes // min(TILE_POSTINGS, max_tile_vectors) + 1
    tile_key = ("list", "row", "column")
    query_tiles = _replicate_lists_to_tiles(
        probes, ("row", tile_rows), ("column", tile_cols)
    ).groupBy(*tile_key)
    candidates = _prune_duplicate_vectors(index.postings, sizes, count)
    posting_tiles = _replicate_lists_to_tiles(
        candidates, ("column", tile_cols), ("row", tile_rows)
    ).groupBy(*tile_key)
    return _rank_neighbours(
        query_tiles.cogroup(posting_tiles).applyInArrow(
            search_tile, _NEIGHBOURS_SCHEMA
        ),
        count,
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select valid ids and vectors. Float32 vectors stay float32 for storage and shuffles."""
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda number: F.abs(number) < math.inf)
    valid_df = vectors.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda n: n != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _sample_by_id_hash(df: DataFrame, total: int, size: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash, filtering out most rows before the sort."""
    hash_fraction = F.pmod(F.xxhash64("vec_id"), F.lit(2**53)) / 2**53
    candidates = df.where(hash_fraction * total < 2 * size + 100)
    return candidates.orderBy(hash_fraction, "vector").limit(size).toArrow()


def _to_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = pa.table(table)["vector"].combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _is_within_distance_ratio(distances: np.ndarray, ratio: float) -> np.ndarray:
    return distances <= ratio * distances[:, :1]


def _assign_posting_lists(
    df: DataFrame,
    graph: Broadcast,
    beam: int,
    select_lists: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a ``lists`` column with each vector's nearest centroids, filtered by ``select_lists``."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_graph = CentroidGraph(*graph.value)
        for batch in _split_batches(batches, _VECTORS_AT_ONCE):
            list_ids, distances = local_graph.nearest(
                _to_matrix(batch, local_graph.centroids.shape[1]), beam
            )
            is_selected = select_lists(list_ids, distances)
            offsets = np.append(0, np.cumsum(is_selected.sum(axis=1)))
            assignments = pa.ListArray.from_arrays(
                offsets, list_ids[is_selected].astype(np.int32)
            )
            yield batch.append_column("lists", assignments)

    return df.mapInArrow(assign_lists, f"{df.schema.toDDL()}, lists array<int>")


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _count_list_sizes(df: DataFrame, n_lists: int) -> np.ndarray:
    sizes = dict(
        df.select(F.explode("lists").alias("list")).groupBy("list").count().collect()
    )
    return np.array([sizes.get(list_id, 0) for list_id in range(n_lists)])


def _lookup_by_list_id(values: np.ndarray, number: Column | str = "list") -> Column:
    return F.get(F.from_json(F.lit(str(values.tolist())), "array<long>"), number)


def _prune_duplicate_vectors(
    postings: DataFrame, sizes: np.ndarray, count: int
) -> DataFrame:
    """Prune duplicate vectors in long lists. Only those with the smallest ids can be returned."""
    is_long = _lookup_by_list_id(sizes, F.col("lists")[0]) > LONG_LIST
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    pruned = (
        postings.where(is_long)
        .withColumn("turn", id_rank)
        .where(F.col("turn") <= count + 1)
    )
    return postings.where(~is_long).union(pruned.drop("turn"))


def _replicate_lists_to_tiles(
    df: DataFrame, hash_axis: tuple[str, np.ndarray], other: tuple[str, np.ndarray]
) -> DataFrame:
    """Hash-partition each list's rows along ``hash_axis`` and replicate them along ``other``."""
    return df.select("vec_id", "vector", F.explode("lists").alias("list")).select(
        "*",
        F.pmod(F.xxhash64("vec_id"), _lookup_by_list_id(hash_axis[1])).alias(
            hash_axis[0]
        ),
        F.explode(F.sequence(F.lit(0), _lookup_by_list_id(other[1]) - 1)).alias(
            other[0]
        ),
    )


def _find_nearest_in_tile(
    query_table: pa.Table, posting_table: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Find the exact nearest neighbours within one tile, processing the queries in blocks."""
    query_ids = query_table["vec_id"].to_numpy()
    ids = posting_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table, dimensions)
    vectors = _to_matrix(posting_table, dimensions)
    if len(np.unique(ids)) < len(ids):
        dedup_keys = np.column_stack([ids, vectors.view(np.int64)])
        _, unique_idx = np.unique(dedup_keys, axis=0, return_index=True)
        ids = ids[unique_idx]
        vectors = vectors[unique_idx]
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    sq_norms = np.square(vectors).sum(axis=1)
    block_size = _DISTANCES_AT_ONCE // (len(ids) + 1) + 1
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        block_ids = query_ids[start : start + block_size]
        query_idx, vector_idx = _find_candidate_pairs(
            block, vectors, sq_norms, block_ids[:, None] != ids, count
        )
        scores = _compute_pair_distances(block, query_idx, vectors, vector_idx)
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((ids[vector_idx], scores, query_idx))[ranks < count]
        results.append(
            (block_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _find_candidate_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    sq_norms: np.ndarray,
    allowed: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``allowed`` pairs in query order, using a matrix product to prune distant ones."""
    if len(vectors) <= count:
        return np.nonzero(allowed)
    # A query's squared norm is a constant term in all of its squared distances, so it is omitted.
    approx_scores = np.where(allowed, sq_norms - 2 * queries @ vectors.T, np.inf)
    tolerance = _ROUNDING_TOLERANCE * (sq_norms.max() + np.square(queries).sum(axis=1))
    thresholds = (
        np.partition(approx_scores, count - 1, axis=1)[:, count - 1] + tolerance
    )
    return np.nonzero(allowed & ~(approx_scores > thresholds[:, None]))


def _compute_pair_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact distance, in chunks because ties can produce many pairs."""
    n_chunks = len(query_idx) * queries.shape[1] // _DISTANCES_AT_ONCE + 1
    chunks = zip(np.array_split(query_idx, n_chunks), np.array_split(other, n_chunks))
    sq_distances = [
        np.square(vectors[v_idx] - queries[q_idx]).sum(axis=1)
        for q_idx, v_idx in chunks
    ]
    return np.sqrt(np.concatenate(sq_distances))


def _rank_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    """Keep each query's top ``count`` across tiles, deduplicating neighbours from multiple lists."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    top_k = candidates.withColumn("rank", rank).where(F.col("rank") <= count)
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()


def _calibrate_index(
    index: PostingIndex, queries: pa.Table, target_recall: float, min_ratio: float
) -> PostingIndex:
    """Return the index with its beam and ratio tuned to reach ``target_recall`` on ``queries``."""
    graph = CentroidGraph(*index.graph.value)
    count = index.count
    dimensions = graph.centroids.shape[1]
    queries = queries.take(np.unique(queries["vec_id"], return_index=True)[1])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, 8 * _VECTORS_AT_ONCE):
            yield from _find_nearest_in_tile(
                queries, pa.table(batch), dimensions, count
            ).to_batches()

    ground_truth = _rank_neighbours(
        index.postings.drop("lists").mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA),
        count,
    )
    neighbour_postings = index.postings.join(
        F.broadcast(materialize(ground_truth)), "vec_id"
    )
    pairs = neighbour_postings.groupBy("query_id", "rank").agg(F.min("lists")).collect()
    if not pairs:
        return index
    centroid_dists = np.sqrt(
        squared_distances(_to_matrix(queries, dimensions), graph.centroids)
    )
    dists_by_query = dict(zip(queries["vec_id"].to_pylist(), centroid_dists))
    dists_and_radii = [
        (dists_by_query[query_id], dists_by_query[query_id][list_ids].min())
        for query_id, _, list_ids in pairs
    ]
    required_ratios = [
        radius / max(dists.min(), _ROUNDING_TOLERANCE * radius, math.ulp(0))
        for dists, radius in dists_and_radii
    ]
    required_beams = [
        np.count_nonzero(dists <= radius) for dists, radius in dists_and_radii
    ]
    return index._replace(
        beam=max(
            index.beam,
            int(
                np.quantile(
                    required_beams, 1 - (1 - target_recall) / 4, method="higher"
                )
            ),
        ),
        ratio=max(
            min_ratio,
            float(np.quantile(required_ratios, target_recall, method="higher")),
        ),
    )

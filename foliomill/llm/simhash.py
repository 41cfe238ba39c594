"""Near-duplicate document clustering with SimHash and covering locality-sensitive hashing.

See Pagh, "Locality-sensitive hashing without false negatives" (2016). For a radius ``r``, each bit
position gets a vector of ``r + 1`` bits, and each non-zero vector ``v`` a mask of the positions
whose vector has an odd dot product with ``v``. Some ``v`` is orthogonal to the vectors of any ``r``
positions, so two fingerprints within Hamming distance ``r`` match under at least one mask.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.components import connected_components
from foliomill.distributed.joins import skew_join
from foliomill.llm.words import map_text_batches
from foliomill.storage.workspace import materialize

MAX_BUCKET_SIZE = 2048

_SEED = 42
_BUCKET_KEYS = ["mask", "masked"]
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text``, setting each bit set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as one shingle. A null text or one without words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_text_batches(lambda: hash_texts, "long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def covering_masks(radius: int, varying_bits: int = -1) -> list[int]:
    """Build masks such that any ``radius`` of the ``varying_bits`` are all cleared by some mask.

    All other bits are set in every mask.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bits = np.array(
        [1 << position for position in range(64) if varying_bits >> position & 1],
        np.uint64,
    )
    is_cleared = (
        np.bitwise_count(np.bitwise_and.outer(vectors, np.resize(vectors, len(bits))))
        % 2
        == 0
    )
    return (~(bits * is_cleared).sum(axis=1)).view(np.int64).tolist()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Documents are connected if their fingerprints differ in at most ``radius`` bits, so all texts
    without words share a group. Texts are not truncated. Other columns are ignored, and empty input
    gives empty output. See ``cluster_fingerprints`` for the handling of null and duplicate ids.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), radius)


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints share a node, so duplicates add no comparisons. No connection is missed:
    a bucket of over ``max_bucket_size`` nodes is split by masks over the bits that still vary in it.

    Rows are clustered by fingerprint only, so a duplicate id may be in several groups. Rows with a
    null id are clustered normally, and a group of only such rows has a null ``component_id``.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = _build_similarity_edges(
        nodes.select("fingerprint"), radius, max(max_bucket_size, 2**radius)
    )
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    node_roots = skew_join(nodes, roots, "fingerprint", "left")
    node_roots = node_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clustered = skew_join(
        fingerprints, skew_join(node_roots, component_ids, "root"), "fingerprint"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _build_similarity_edges(
    nodes: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Build enough edges to connect all distinct fingerprints within Hamming distance ``radius``."""

    @F.arrow_udf("array<long>")
    def refine_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [covering_masks(radius, bits) for bits in varying_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    def build_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (members.values.to_numpy() for members in batch["members"])
            pairs = [
                pair
                for members in buckets
                for pair in _build_star_edges(members, radius)
            ]
            edges = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    hash_col = F.col("fingerprint")
    is_oversized = F.col("size") > max_bucket_size
    bucket_aggs = (
        F.count("*").alias("size"),
        F.bit_or(hash_col).bitwiseXOR(F.bit_and(hash_col)).alias("varying"),
    )
    pending = nodes.withColumn(
        "masks", F.lit(covering_masks(radius)).cast("array<long>")
    )
    pending = pending.select(hash_col, F.explode("masks").alias("mask"))
    edge_dfs = []
    while True:
        keyed = pending.withColumn("masked", hash_col.bitwiseAND(F.col("mask")))
        collisions = materialize(
            keyed.groupBy(*_BUCKET_KEYS).agg(*bucket_aggs).where(F.col("size") > 1)
        )
        small_bucket_rows = skew_join(
            keyed, collisions.where(~is_oversized), _BUCKET_KEYS, "left_semi"
        )
        buckets = small_bucket_rows.groupBy(*_BUCKET_KEYS).agg(
            F.collect_list(hash_col).alias("members")
        )
        edge_dfs.append(
            buckets.select("members").mapInArrow(
                build_bucket_edges, "one long, other long"
            )
        )
        if collisions.where(is_oversized).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        refined_masks = collisions.where(is_oversized).select(
            *_BUCKET_KEYS, refine_masks("varying").alias("masks")
        )
        rebucketed = skew_join(keyed, refined_masks, _BUCKET_KEYS).select(
            hash_col, F.explode("masks").alias("mask")
        )
        pending = materialize(rebucketed.distinct())


def _build_star_edges(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield edges from the minimum of each connected component in a bucket to its other members."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            within_radius = (
                np.bitwise_count((frontier[:, None] ^ unvisited).view(np.uint64))
                <= radius
            ).any(0)
            frontier = unvisited[within_radius]
            unvisited = unvisited[~within_radius]
            yield from zip(repeat(root), frontier.tolist())


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` whose id is their ``component_id`` in ``groups``, with all columns.

    Among rows that share such an id, including a null one, the row with the maximum text is kept.
    """
    key = F.struct("doc_id")
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    id_stats = groups.groupBy(key.alias("key")).agg(
        is_canonical.alias("leads"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(id_stats.where(~F.col("leads") | (F.col("n_rows") > 1)))
    join_condition = F.struct(docs["doc_id"]) == duplicates["key"]
    unique_docs = docs.join(duplicates, join_condition, "left_anti")
    if duplicates.where("leads").isEmpty():
        return unique_docs
    duplicate_id_docs = docs.join(
        duplicates.where("leads"), join_condition, "left_semi"
    )
    row_structs = duplicate_id_docs.select(
        "doc_id", F.struct("text").alias("rank"), F.struct("*").alias("row")
    )
    deduplicated = row_structs.groupBy("doc_id").agg(
        F.max_by("row", "rank").alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))

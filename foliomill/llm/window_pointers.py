"""Link each compact window to the earliest window in the corpus with the same min-hash.

There is about one window per four words, so windows are packed for the shuffle: one compressed row
per buffered batch (shipment) and hash bucket (route). To avoid skew, when a hash repeats within a
batch, only its earliest window (the delegate) goes to that hash's route. The rest (followers) are
salted across all routes, and their source is resolved afterwards with a skew join. A task holds
one route at a time, and the route count scales with the corpus so that each route fits in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.llm.arrays import flag_run_starts, splitmix64
from foliomill.llm.compact_windows import (
    SimilarityConfig,
    compact_windows,
    hash_shingles,
)
from foliomill.llm.words import to_python_list, limit_batch_bytes
from foliomill.storage.workspace import materialize

WINDOWS_PER_ROUTE = 2**20

_WINDOWS_PER_SHIPMENT = 2**19
_ROUTES_PER_PARTITION = 4
_BYTES_PER_WORD = 6
_PLAIN, _DELEGATE, _FOLLOWER = range(3)

# A window represents ``starts`` consecutive passages, the first beginning at ``centre - lead``. Its
# ``key`` is its min-hash, adjusted so that the key modulo the hash count is the hash function index.
_WINDOW_DTYPE = np.dtype(
    {
        "names": ["key", "doc_id", "centre", "lead", "starts", "role"],
        "formats": ["i8", "i8", "i4", "i2", "i2", "i1"],
    }
)
_POINTERS_SCHEMA = (
    "doc_id long, first int, starts short, function short, source_id long, shift int, "
    "key long, source_centre int"
)


def window_pointers(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the windows that share a min-hash, given rows of ``doc_id`` and binary ``text``.

    Each row has the hash ``function``, the ``first`` start position, the number of ``starts``, and
    the word offset (``shift``) to the earliest window with that hash, in document ``source_id``.
    """
    n_routes = choose_route_count(texts, config)

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in limit_batch_bytes(batches):
            buffer.append(_extract_windows(batch, config))
            if sum(map(len, buffer)) >= _WINDOWS_PER_SHIPMENT:
                yield _serialize_windows(np.concatenate(buffer), n_routes)
                buffer = []
        if buffer:
            yield _serialize_windows(np.concatenate(buffer), n_routes)

    def build_route_pointers(packed_table: pa.Table) -> pa.Table:
        return _build_source_pointers(_deserialize_windows(packed_table), config)

    packed = texts.mapInArrow(pack_windows, "route long, pack binary")
    pointers = materialize(
        packed.groupBy("route").applyInArrow(build_route_pointers, _POINTERS_SCHEMA)
    )
    resolved = pointers.where(F.isnotnull("source_id"))
    followers = pointers.where(F.isnull("source_id")).drop("source_id", "source_centre")
    sources = resolved.select("key", "source_id", "source_centre").distinct()
    shift = F.col("shift") + F.col("source_centre")
    resolved_followers = skew_join(followers, sources, "key").withColumn("shift", shift)
    return resolved.unionByName(resolved_followers).drop("key", "source_centre")


def choose_route_count(texts: DataFrame, config: SimilarityConfig) -> int:
    """Choose enough routes to use all partitions and limit each to about ``WINDOWS_PER_ROUTE``."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    estimated_windows = 2 * estimated_words * config.hashes // config.width
    return max(
        _ROUTES_PER_PARTITION * n_partitions, estimated_windows // WINDOWS_PER_ROUTE + 1
    )


def _extract_windows(batch: pa.RecordBatch, config: SimilarityConfig) -> np.ndarray:
    shingles, text_ranges = hash_shingles(batch["text"], config.shingle_words)
    window_arrays = []
    for hash_index, salt in enumerate(
        splitmix64(np.arange(1, config.hashes + 1, dtype=np.uint64))
    ):
        hashes = shingles * (salt | np.uint64(1))
        text_indices, left, centre, right = compact_windows(
            hashes, text_ranges, config.width
        )
        first_start = np.maximum(left, centre - config.width + 1)
        windows = np.zeros(len(text_indices), _WINDOW_DTYPE)
        windows["key"] = (
            hashes[centre].view(np.int64) // config.hashes * config.hashes + hash_index
        )
        windows["doc_id"] = batch["doc_id"].to_numpy()[text_indices]
        windows["centre"], windows["lead"] = (
            centre - text_ranges[0][text_indices],
            centre - first_start,
        )
        windows["starts"] = np.minimum(centre, right - config.width) + 1 - first_start
        window_arrays.append(windows)
    return np.concatenate(window_arrays)


def _group_by_key(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows sorted by key and position, their group ids, and each group's offset."""
    windows = windows.take(
        np.lexsort((windows["centre"], windows["doc_id"], windows["key"]))
    )
    is_group_start = flag_run_starts(windows["key"])
    return windows, np.cumsum(is_group_start) - 1, np.flatnonzero(is_group_start)


def _serialize_windows(windows: np.ndarray, n_routes: int) -> pa.RecordBatch:
    """Pack windows into one compressed row per route, salting all but the first of each hash."""
    windows, group_ids, group_starts = _group_by_key(windows)
    windows["role"] = _FOLLOWER
    windows["role"][group_starts] = np.where(
        np.bincount(group_ids) > 1, _DELEGATE, _PLAIN
    )
    salt = (windows["role"] == _FOLLOWER) * (windows["doc_id"] + windows["centre"])
    route_ids = (
        splitmix64((windows["key"] + salt).view(np.uint64)).view(np.int64) % n_routes
    )
    order = np.argsort(route_ids, kind="stable")
    route_starts = np.flatnonzero(flag_run_starts(route_ids[order]))
    # Byte-transpose the records (all first bytes, then all second bytes, ...) to improve compression.
    records = windows.take(order).view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(chunk.T.tobytes()) for chunk in np.split(records, route_starts)[1:]
    ]
    return pa.record_batch(
        {
            "route": route_ids[order[route_starts]],
            "pack": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_windows(packed_table: pa.Table) -> np.ndarray:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, to_python_list(packed_table["pack"])
    )
    byte_planes = [
        np.frombuffer(data, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for data in decompressed
    ]
    return np.hstack(byte_planes).T.ravel().view(_WINDOW_DTYPE)


def _build_source_pointers(windows: np.ndarray, config: SimilarityConfig) -> pa.Table:
    """Build source pointers for one route. Followers keep their join key to be resolved later."""
    windows, group_ids, group_starts = _group_by_key(windows)
    sources = windows.take(group_starts[group_ids])
    is_plain = windows["role"] == _PLAIN
    is_follower = windows["role"] == _FOLLOWER
    is_shared = (
        np.bincount(group_ids, ~is_plain | (windows["doc_id"] != sources["doc_id"]))[
            group_ids
        ]
        > 0
    )
    pointers = {
        "doc_id": windows["doc_id"],
        "first": windows["centre"] - windows["lead"],
        "starts": windows["starts"],
        "function": (windows["key"] % config.hashes).astype(np.int16),
        "source_id": pa.array(sources["doc_id"], mask=is_follower),
        "shift": sources["centre"] * ~is_follower - windows["centre"],
        "key": pa.array(windows["key"], mask=is_plain),
        "source_centre": pa.array(sources["centre"], mask=is_plain | is_follower),
    }
    return pa.table(pointers).filter(is_shared)

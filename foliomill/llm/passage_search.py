"""Exact similarity search for still-unmatched starts, over the spans that share min-hashes.

Shingles are ordered by ascending frequency. Two similar passages must share one of their few
rarest shingles, their *prefix* (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). A common sentence within new text is in no prefix, so it generates no pairs. The
later the shared shingle appears in a prefix, the smaller the possible overlap, and the smaller the
other passage must be: the ``room`` column holds that size limit. Posting lists are keyed by
``shingle``, ``size`` and ``room``, so texts that share a line just under the passage length are
never paired. Each unmatched start probes the compatible lists from the earliest posting onward, in
growing batches, until it finds a match or exhausts them.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, semi_join
from foliomill.distributed.ordered import with_row_number
from foliomill.llm.arrays import (
    lengths_to_offsets,
    expand_intervals,
    offsets_to_segment_ids,
    flag_run_starts,
)
from foliomill.llm.compact_windows import SimilarityConfig
from foliomill.llm.words import slices_by_size, release_memory_between_batches
from foliomill.storage.workspace import materialize

_FIRST_HOLDERS, _GROWTH = 8, 8
_SHINGLES_AT_ONCE, _ROWS_AT_ONCE = 2**14, 2**12
_EPSILON = 1e-9

_POSTING_LIST_KEYS = ["shingle", "size", "room"]
_PREFIX_KEYS_SCHEMA = (
    "stretch long, doc_id long, shingle long, size long, room long, asks boolean, "
    "low long, high long"
)
_MATCHES_SCHEMA = (
    "stretch long, doc_id long, source_id long, shift long, first long, end long"
)


def find_remaining_matches(
    stretches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find a match for each unmatched start that is similar to one in an earlier document's span.

    Each row of ``stretches`` is a span with an ID (``stretch``), a ``doc_id``, its ``first`` start,
    its ``shingles``, and an ``unmatched`` flag per start.
    """
    keys = materialize(_keys(stretches, likeness))
    probes, postings = _find_candidate_posting_lists(
        keys.where("asks"), keys.where("NOT asks")
    )

    matches = stretches.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, similarity double"
    ).limit(0)
    rank_start, rank_end = 0, _FIRST_HOLDERS
    while not probes.isEmpty():
        pairs = _join_earlier_documents(
            probes, postings.where(F.col("place").between(rank_start, rank_end - 1))
        )
        matches = matches.unionByName(
            materialize(_compared(pairs, stretches, matches, likeness))
        )
        pending = _join_earlier_documents(
            probes, postings.where(F.col("place") == rank_end)
        )
        pending = pending.join(_find_unmatched_starts(stretches, matches), "stretch")
        pending = pending.where("exists(open, start -> start BETWEEN low AND high)")
        probes = materialize(pending.select(*probes.columns))
        rank_start = rank_end
        rank_end = rank_end * _GROWTH
    return matches.drop("stretch")


def _find_candidate_posting_lists(
    probes: DataFrame, index_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return probes paired with their candidate posting lists, and the postings ranked by ``place``."""

    def is_size_compatible(probe: Column) -> Column:
        return (F.col("size") <= probe["room"]) & (probe["size"] <= F.col("room"))

    probes = probes.withColumn("own", F.struct("size", "room")).drop(
        "size", "room", "asks"
    )
    size_constraints = probes.groupBy("shingle").agg(
        F.collect_set("own").alias("wishes")
    )
    index_keys = skew_join(index_keys, size_constraints, "shingle").where(
        F.exists("wishes", is_size_compatible)
    )
    index_keys = materialize(
        index_keys.selectExpr(
            *_POSTING_LIST_KEYS, "doc_id AS source_id", "low", "stretch AS source"
        )
    )
    postings = materialize(
        with_row_number(
            index_keys, _POSTING_LIST_KEYS, ["source_id", "low", "source"], "place"
        )
    )
    first_postings = postings.where("place = 0").select(
        *_POSTING_LIST_KEYS, "source_id"
    )
    candidates = (
        skew_join(probes, first_postings, "shingle")
        .where(is_size_compatible(F.col("own")))
        .where("source_id < doc_id")
    )
    return materialize(candidates.drop("own", "source_id")), postings.drop("low")


def _join_earlier_documents(probes: DataFrame, holders: DataFrame) -> DataFrame:
    return skew_join(probes, holders, _POSTING_LIST_KEYS).where("source_id < doc_id")


def _find_unmatched_starts(
    stretches: DataFrame, found: DataFrame, *columns: str
) -> DataFrame:
    """Return each span's unmatched starts as ``open``, excluding those matched in ``found``."""
    matched_starts = F.flatten(
        F.collect_list(F.expr("sequence(first, end - 1)"))
    ).alias("taken")
    starts_expr = "array_compact(transform(unmatched, (is_open, at) -> IF(is_open, first + at, NULL)))"
    return stretches.join(
        found.groupBy("stretch").agg(matched_starts), "stretch", "left"
    ).selectExpr(
        "stretch",
        f"array_except({starts_expr}, coalesce(taken, array())) AS open",
        *columns,
    )


def _keys(stretches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build each span's index keys and probe keys (``asks``), covering starts ``low`` to ``high``."""
    occurrences = stretches.select(
        "stretch", "doc_id", F.posexplode("shingles").alias("at", "shingle")
    )
    counts = occurrences.groupBy("shingle").agg(
        F.count("*").alias("uses"),
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("last"),
    )
    shared_shingles = materialize(counts.where("earliest < last").drop("last"))
    with_counts = skew_join(
        occurrences.drop("doc_id"), shared_shingles, "shingle"
    ).repartition("stretch")
    shingle_stats = F.collect_list(F.struct("at", "uses", "earliest")).alias("tallies")
    spans_with_stats = stretches.join(
        with_counts.groupBy("stretch").agg(shingle_stats), "stretch"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in release_memory_between_batches(batches):
            sizes = batch["shingles"].value_lengths().to_numpy()
            for row_slice in slices_by_size(sizes, _SHINGLES_AT_ONCE):
                yield from _generate_prefix_keys(batch[row_slice], likeness)

    return spans_with_stats.mapInArrow(process_partition, _PREFIX_KEYS_SCHEMA)


def _generate_prefix_keys(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    width = likeness.width
    threshold = likeness.similarity - _EPSILON
    shingles = batch["shingles"].flatten().to_numpy()
    offsets = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())
    stats_row_idx = offsets_to_segment_ids(
        lengths_to_offsets(batch["tallies"].value_lengths().to_numpy())
    )
    pos, count, min_doc_id = (
        field.to_numpy() for field in batch["tallies"].flatten().flatten()
    )
    frequency = np.zeros(len(shingles), int)
    in_earlier_doc = np.zeros(len(shingles), bool)
    frequency[offsets[stats_row_idx] + pos] = count
    in_earlier_doc[offsets[stats_row_idx] + pos] = (
        min_doc_id < batch["doc_id"].to_numpy()[stats_row_idx]
    )

    order = np.lexsort((shingles, frequency, offsets_to_segment_ids(offsets)))
    is_distinct = flag_run_starts(offsets_to_segment_ids(offsets), shingles[order])
    rank = np.empty(len(order), np.int32)
    rank_to_idx = order[is_distinct]
    rank[order] = np.cumsum(is_distinct) - 1

    row_idx, start = expand_intervals(offsets[:-1], offsets[1:] - width + 1)
    passages = np.sort(sliding_window_view(rank, width)[start], axis=1)
    is_first_occurrence = np.diff(passages, axis=1, prepend=np.int32(-1)) > 0
    remaining = np.cumsum(is_first_occurrence[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
    size = remaining[:, 0]
    in_prefix = is_first_occurrence & (
        remaining >= np.ceil(threshold * size).astype(np.int32)[:, None]
    )
    start += (batch["first"].to_numpy() - offsets[:-1])[row_idx]
    unmatched = batch["unmatched"].flatten().to_numpy(zero_copy_only=False)
    size_bits = width.bit_length()
    passage_bits = len(passages).bit_length()

    for is_probe, is_shared, is_eligible in (
        (False, frequency > 0, True),
        (True, in_earlier_doc, unmatched),
    ):
        is_shared = is_shared[rank_to_idx][passages] & is_first_occurrence
        can_match = is_eligible & (is_shared.sum(axis=1) >= threshold * size)
        passage_idx, prefix_pos = np.nonzero(is_shared & in_prefix & can_match[:, None])
        max_match_size = (
            remaining[passage_idx, prefix_pos] * (1 + 1 / max(threshold, _EPSILON))
            - size[passage_idx]
        )
        packed_key = (
            passages[passage_idx, prefix_pos].astype(int) << size_bits
            | size[passage_idx]
        )
        packed_key = packed_key << size_bits | np.minimum(max_match_size, width).astype(
            int
        )
        entries = np.sort(packed_key << passage_bits | passage_idx)
        packed_key = entries >> passage_bits
        passage_idx = entries & 2**passage_bits - 1
        # Deduplicate index keys per size, keeping the largest size limit (``room``).
        run_starts = flag_run_starts(
            packed_key if is_probe else packed_key >> size_bits
        )
        packed_key = packed_key[np.roll(run_starts, -1)]
        run_starts = np.flatnonzero(run_starts)
        keys = {
            "stretch": batch["stretch"].take(row_idx[passage_idx[run_starts]]),
            "doc_id": batch["doc_id"].take(row_idx[passage_idx[run_starts]]),
            "shingle": shingles[rank_to_idx[packed_key >> 2 * size_bits]],
            "size": packed_key >> size_bits & 2**size_bits - 1,
            "room": packed_key & 2**size_bits - 1,
            "asks": np.full(len(run_starts), is_probe),
            "low": start[np.minimum.reduceat(passage_idx, run_starts)],
            "high": start[np.maximum.reduceat(passage_idx, run_starts)],
        }
        yield pa.record_batch(keys)


def _compared(
    pairs: DataFrame, stretches: DataFrame, found: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Verify pairs by streaming each span to a task, followed by its sources, earliest first."""
    pairs = pairs.groupBy("stretch", "source").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    span_columns = ["doc_id", "first", "shingles"]
    sources = skew_join(
        pairs, stretches.selectExpr("stretch AS source", *span_columns), "source"
    )
    probes = _find_unmatched_starts(
        stretches.join(pairs, "stretch", "left_semi"), found, *span_columns
    )
    combined_df = probes.unionByName(sources, allowMissingColumns=True).fillna(
        0, ["low", "high"]
    )
    sorted_df = combined_df.repartition("stretch").sortWithinPartitions(
        "stretch", F.isnotnull("source"), "doc_id", "first"
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, group in groupby(_rows(batches), itemgetter("stretch")):
            buffer.extend(_find_best_matches(next(group), group, likeness))
            if len(buffer) >= _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return sorted_df.drop("source").mapInArrow(
        process_partition, f"{_MATCHES_SCHEMA}, similarity double"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in release_memory_between_batches(batches):
        names = batch.column_names
        for values in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            yield dict(zip(names, values))


def _find_best_matches(
    probe: dict, sources: Iterator[dict], likeness: SimilarityConfig
) -> Iterator[dict]:
    """Yield each unmatched start's best match in the first source that meets the threshold."""
    starts, width = probe["open"], likeness.width
    vocabulary, codes = np.unique(probe["shingles"], return_inverse=True)
    probe_matrix = _build_membership_matrix(codes, len(vocabulary), width)[
        starts - probe["first"]
    ]
    sizes = probe_matrix.sum(axis=1, dtype=int)
    for source in sources:
        if not ((source["low"] <= starts) & (starts <= source["high"])).any():
            continue
        codes = np.searchsorted(vocabulary[:-1], source["shingles"])
        in_vocabulary = vocabulary[codes] == source["shingles"]
        in_source = np.bincount(codes[in_vocabulary], minlength=len(vocabulary)) > 0
        source_sizes = _count_distinct_shingles(source["shingles"], width)
        max_overlap = (probe_matrix @ in_source).astype(int)
        min_source_size = np.maximum(source_sizes.min(), max_overlap)
        candidate_idx = np.flatnonzero(
            max_overlap / (sizes + min_source_size - max_overlap) >= likeness.similarity
        )
        if not len(candidate_idx):
            continue
        source_matrix = _build_membership_matrix(
            np.where(in_vocabulary, codes, -1), len(vocabulary), width
        )
        overlap = (probe_matrix[candidate_idx] @ source_matrix.T).astype(int)
        similarities = overlap / (sizes[candidate_idx, None] + source_sizes - overlap)
        is_match = similarities.max(axis=1) >= likeness.similarity
        candidate_idx, similarities = candidate_idx[is_match], similarities[is_match]
        start = starts[candidate_idx]
        shift = source["first"] + similarities.argmax(axis=1) - start
        is_run_start = flag_run_starts(shift, start - np.arange(len(start)))
        min_similarity = np.minimum.reduceat(
            similarities.max(axis=1), np.flatnonzero(is_run_start)
        )
        metadata = {
            "stretch": probe["stretch"],
            "doc_id": probe["doc_id"],
            "source_id": source["doc_id"],
        }
        for match in zip(
            shift[is_run_start],
            start[is_run_start],
            start[np.roll(is_run_start, -1)] + 1,
            min_similarity,
        ):
            yield metadata | dict(zip(("shift", "first", "end", "similarity"), match))
        starts, probe_matrix, sizes = (
            np.delete(array, candidate_idx, 0)
            for array in (starts, probe_matrix, sizes)
        )


def _build_membership_matrix(codes: np.ndarray, n_codes: int, width: int) -> np.ndarray:
    """Build a 0/1 matrix marking the codes in the passage at each start. Code -1 is ignored."""
    passages = sliding_window_view(codes, width)
    matrix = np.zeros((len(passages), n_codes + 1), np.float32)
    matrix[np.arange(len(passages))[:, None], passages] = 1
    return matrix[:, :-1]


def _count_distinct_shingles(shingles: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct shingles in the passage at each start."""
    if np.diff(np.sort(shingles)).all():
        return np.full(len(shingles) - width + 1, width)
    return 1 + np.count_nonzero(
        np.diff(np.sort(sliding_window_view(shingles, width))), axis=1
    )

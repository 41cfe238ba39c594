"""Per-batch logic for generating and verifying near-duplicate passage candidates.

A *start* is the word offset at which a minimum-length passage begins. A *candidate* indicates that
the starts in ``[first, end)`` may duplicate those offset by ``shift`` words in ``source_id``. A
candidate with a null source shares enough min-hashes to duplicate, or be duplicated by, any text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foliomill.llm.arrays import (
    Intervals,
    lengths_to_offsets,
    clip_intervals,
    find_covered_intervals,
    expand_intervals,
    offsets_to_segment_ids,
    flag_run_starts,
)
from foliomill.llm.compact_windows import SimilarityConfig, hash_shingles
from foliomill.llm.words import (
    to_python_list,
    binary_array_from_offsets,
    slices_by_size,
)

# Fetch sources in parts covering this many starts, to avoid shuffling a long source as one value.
STARTS_PER_PART = 128
CANDIDATES_SCHEMA = "doc_id long, source_id long, shift long, first long, end long"
EXCERPTS_SCHEMA = "source_id long, part long, excerpt binary"
VERIFICATION_SCHEMA = f"{CANDIDATES_SCHEMA}, similarity double, shingles array<long>, unmatched array<boolean>"

_POINTERS_AT_ONCE, _STARTS_AT_ONCE = 2**18, 2**15
# A packed position stores the start in its low bits and the group ID in its high bits.
_START_BITS = 32
_START_MASK = 2**_START_BITS - 1


def claims_of(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Generate candidates by merging each document's ``pointers`` intervals across hash functions."""
    for row_slice in slices_by_size(
        batch["pointers"].value_lengths().to_numpy(), _POINTERS_AT_ONCE
    ):
        yield from _merge_intervals(batch[row_slice], likeness)


def _merge_intervals(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    row_idx, pointers = _flatten_with_parent_indices(batch["pointers"])
    fields = np.array(
        [batch["doc_id"].take(row_idx), *pointers.flatten()[:4]], np.int64
    )
    doc_id, source_id, shift, first, n_starts = fields[:, np.lexsort(fields[2::-1])]

    def compute_group_offsets(*columns: np.ndarray) -> np.ndarray:
        """Return base offsets that keep groups disjoint and encode each group's first row index."""
        first_rows = np.where(flag_run_starts(*columns), np.arange(len(doc_id)), 0)
        return np.maximum.accumulate(first_rows) << _START_BITS

    def build_candidate_batch(
        low: np.ndarray, high: np.ndarray, has_source: bool
    ) -> pa.RecordBatch:
        row_idx = low >> _START_BITS
        source = pa.array(
            source_id[row_idx], mask=np.full(len(row_idx), not has_source)
        )
        columns = [
            doc_id[row_idx],
            source,
            shift[row_idx],
            low & _START_MASK,
            high & _START_MASK,
        ]
        return pa.record_batch(
            columns, ["doc_id", "source_id", "shift", "first", "end"]
        )

    pos = compute_group_offsets(doc_id, source_id) + first
    is_cross_doc = source_id != doc_id
    covered = find_covered_intervals(
        pos[is_cross_doc], (pos + n_starts)[is_cross_doc], likeness.agreeing
    )
    window_idx, low, high = clip_intervals(pos, pos + n_starts, covered)
    diagonal = compute_group_offsets(doc_id, source_id, shift)[window_idx]
    yield build_candidate_batch(
        *find_covered_intervals(
            diagonal + (low & _START_MASK), diagonal + (high & _START_MASK)
        ),
        True,
    )

    pos = compute_group_offsets(doc_id) + first
    yield build_candidate_batch(
        *find_covered_intervals(pos, pos + n_starts, likeness.agreeing), False
    )


def excerpts_of(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the requested ``parts`` of each ``text`` as the low 32 bits of each shingle hash."""
    shingles, (starts, ends) = hash_shingles(batch["text"], likeness.shingle_words)
    row_idx, part = _flatten_with_parent_indices(batch["parts"])
    low = starts[row_idx] + part.to_numpy() * STARTS_PER_PART
    high = np.clip(ends[row_idx], low, low + STARTS_PER_PART + likeness.width - 1)
    hashes = pa.py_buffer(shingles[expand_intervals(low, high)[1]].astype("<u4"))
    excerpt = binary_array_from_offsets(
        hashes, 4 * lengths_to_offsets(high - low)
    ).cast(pa.binary())
    source_id = batch["doc_id"].take(row_idx)
    yield pa.record_batch({"source_id": source_id, "part": part, "excerpt": excerpt})


class _Claims(NamedTuple):
    """A batch's candidates, with starts offset by ``origin`` to index its flattened shingle array.

    Adding ``across`` to a start in ``comparable`` gives the corresponding index in ``excerpts``.
    """

    about: pa.RecordBatch
    origin: np.ndarray
    sourceless: Intervals
    comparable: Intervals
    across: np.ndarray
    excerpts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, text_bounds: Intervals, width: int) -> "_Claims":
        source_row_idx, sources = _flatten_with_parent_indices(batch["sources"])
        source_id, part, excerpts, candidate_lists = sources.flatten()
        source_idx, candidates = _flatten_with_parent_indices(candidate_lists)
        shift, first, end = (field.to_numpy() for field in candidates.flatten())
        row_idx = source_row_idx[source_idx]
        source_id = source_id.take(source_idx)
        metadata = {
            "doc_id": batch["doc_id"].take(row_idx),
            "source_id": source_id,
            "shift": shift,
        }

        doc_offsets = text_bounds[0][row_idx]
        low = doc_offsets + first
        high = np.minimum(doc_offsets + end, text_bounds[1][row_idx] - width + 1)
        sourceless = low, np.where(source_id.is_null(), high, low)

        excerpts = to_python_list(excerpts.fill_null(b""))
        excerpt_offsets = lengths_to_offsets(np.fromiter(map(len, excerpts), int) // 4)
        part_start = part.fill_null(0).to_numpy()[source_idx] * STARTS_PER_PART
        excerpt_shift = excerpt_offsets[source_idx] - part_start + shift - doc_offsets
        low = np.maximum(low, excerpt_offsets[source_idx] - excerpt_shift)
        high = np.maximum(
            np.minimum(
                high, excerpt_offsets[source_idx + 1] - width + 1 - excerpt_shift
            ),
            low,
        )
        excerpt_hashes = np.frombuffer(b"".join(excerpts), "<u4")
        return cls(
            pa.record_batch(metadata),
            doc_offsets,
            sourceless,
            (low, high),
            excerpt_shift,
            excerpt_hashes,
        )

    def verdicts(
        self,
        candidate_idx: np.ndarray,
        starts: Intervals,
        similarity: np.ndarray,
        *span_columns: pa.Array,
    ) -> pa.RecordBatch:
        first, end = (bound - self.origin[candidate_idx] for bound in starts)
        nulls = (
            pa.nulls(len(candidate_idx), pa.list_(dtype))
            for dtype in (pa.int64(), pa.bool_())
        )
        result_columns = [first, end, similarity, *(span_columns or nulls)]
        names = [
            *self.about.column_names,
            "first",
            "end",
            "similarity",
            "shingles",
            "unmatched",
        ]
        return pa.record_batch(
            [*self.about.take(candidate_idx).columns, *result_columns], names
        )


def verdicts_of(
    batch: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the verified candidate ranges, then the ``shingles`` of spans with a null source.

    Starts that match a source exactly are omitted from those spans, as the source represents them.
    """
    width = likeness.width
    shingles, text_bounds = hash_shingles(batch["text"], likeness.shingle_words)
    candidates = _Claims.of(batch, text_bounds, width)
    doc_hashes = shingles.astype("<u4")
    candidate_idx, start = expand_intervals(*candidates.sourceless)
    pending_candidate = np.full(len(shingles), -1)
    pending_candidate[start] = candidate_idx
    unmatched = np.ones(len(shingles), bool)

    low, high = candidates.comparable
    for chunk in slices_by_size(high - low + width, _STARTS_AT_ONCE):
        candidate_idx, start = expand_intervals(low[chunk], high[chunk])
        candidate_idx += chunk.start
        source_start = start + candidates.across[candidate_idx]
        similarity = _compute_similarities(
            candidate_idx,
            (doc_hashes, start),
            (candidates.excerpts, source_start),
            likeness,
        )
        is_match = similarity >= likeness.similarity
        candidate_idx = candidate_idx[is_match]
        start = start[is_match]
        unmatched[start] = False
        pending_candidate[start[similarity[is_match] == 1]] = -1
        is_run_start = flag_run_starts(candidate_idx, start - np.arange(len(start)))
        runs = start[is_run_start], start[np.roll(is_run_start, -1)] + 1
        min_similarity = np.minimum.reduceat(
            similarity[is_match], np.flatnonzero(is_run_start)
        )
        yield candidates.verdicts(candidate_idx[is_run_start], runs, min_similarity)

    start = np.flatnonzero(pending_candidate >= 0)
    indices = np.arange(len(start))
    is_run_start = flag_run_starts(pending_candidate[start], start - indices)
    is_run_start = (
        indices - np.maximum.accumulate(indices * is_run_start)
    ) % STARTS_PER_PART == 0
    low = start[is_run_start]
    high = start[np.roll(is_run_start, -1)] + 1
    span_columns = _slice_to_lists(
        shingles.view(np.int64), low, high + width - 1
    ), _slice_to_lists(unmatched, low, high)
    yield candidates.verdicts(
        pending_candidate[low], (low, high), np.zeros(len(low)), *span_columns
    )


def _compute_similarities(
    candidate_idx: np.ndarray, doc: tuple, source: tuple, likeness: SimilarityConfig
) -> np.ndarray:
    """Return the Jaccard similarity for each pair of starts, or 0 if it cannot reach the threshold.

    Each side is a ``(hashes, starts)`` tuple. Most candidates come from a single shared sentence;
    counting the distinct shingles missing from a candidate's entire source range prunes them cheaply.
    """
    width = likeness.width
    is_run_start = flag_run_starts(candidate_idx)
    similarity = np.zeros(len(candidate_idx))
    if not len(candidate_idx):
        return similarity

    def pack_candidate_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        run_idx, pos = expand_intervals(
            starts[is_run_start], starts[np.roll(is_run_start, -1)] + width
        )
        return run_idx << 32 | hashes[pos]

    def get_windows(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sliding_window_view(hashes, width)[starts[can_match]]

    packed_hashes = np.concatenate(
        [pack_candidate_hashes(*source), pack_candidate_hashes(*doc)]
    )
    codes = pa.array(packed_hashes).dictionary_encode().indices.to_numpy()
    distinct_before = np.maximum.accumulate(codes)[len(packed_hashes) // 2 - 1 :]
    offsets = np.arange(len(candidate_idx)) + (np.cumsum(is_run_start) - 1) * (
        width - 1
    )
    n_missing = distinct_before[offsets + width] - distinct_before[offsets]
    can_match = (width - n_missing) / width >= likeness.similarity
    similarity[can_match] = _rowwise_jaccard(get_windows(*doc), get_windows(*source))
    return similarity


def _rowwise_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity of corresponding rows in two matrices, treating rows as sets."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)

    similarity = np.ones(len(left))
    is_different = (left != right).any(axis=1)
    left = left[is_different]
    right = right[is_different]
    union_size = count_distinct(np.hstack([left, right]))
    similarity[is_different] = (
        count_distinct(left) + count_distinct(right) - union_size
    ) / union_size
    return similarity


def _slice_to_lists(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.ListArray:
    """Return one list of values for each ``[low, high)`` interval."""
    offsets = lengths_to_offsets(high - low).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[expand_intervals(low, high)[1]])


def _flatten_with_parent_indices(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's parent list index, along with the flattened elements."""
    return (
        offsets_to_segment_ids(lengths_to_offsets(lists.value_lengths().to_numpy())),
        lists.flatten(),
    )

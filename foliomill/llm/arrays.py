"""NumPy helpers for hashes, runs and half-open intervals, for use on one batch inside a task."""

import numpy as np

Intervals = tuple[np.ndarray, np.ndarray]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` unsigned values."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + len(hashes)]
    return splitmix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def expand_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand intervals into their points, returned as ``(interval index, point)`` arrays."""
    offsets = lengths_to_offsets(np.maximum(ends - starts, 0))
    interval_ids = offsets_to_segment_ids(offsets)
    return interval_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[interval_ids]


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> Intervals:
    """Return the sorted, maximal intervals covered by at least ``min_coverage`` input intervals."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def clip_intervals(
    starts: np.ndarray, ends: np.ndarray, bounds: Intervals
) -> tuple[np.ndarray, ...]:
    """Intersect intervals with the sorted, disjoint ``bounds``, returning (index, start, end)."""
    low = np.searchsorted(bounds[1], starts, "right")
    high = np.searchsorted(bounds[0], ends)
    i, j = expand_intervals(low, high)
    return i, np.maximum(starts[i], bounds[0][j]), np.minimum(ends[i], bounds[1][j])


def complement_intervals(intervals: Intervals) -> Intervals:
    """Return the complement of sorted, disjoint intervals."""
    limits = np.iinfo(np.int64)
    return np.append(limits.min, intervals[1]), np.append(intervals[0], limits.max)

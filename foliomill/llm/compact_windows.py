"""Compact windows: all subsequences of a text that share a min-hash, represented as one interval.

See Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023). In the Cartesian tree of
a text's hash values, each node is the minimum of the range its subtree spans, so it is the min-hash
of every subsequence of that range that includes it. Only subtrees spanning at least ``width``
values are needed, and a text of ``n`` values has about ``2n / width`` of those.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foliomill.llm.arrays import (
    Intervals,
    expand_intervals,
    rolling_hashes,
    flag_run_starts,
)
from foliomill.llm.words import WHITESPACE, split_words, build_vocabulary, word_hashes


class SimilarityConfig(NamedTuple):
    """Near-duplicate thresholds. Candidates must match on ``agreeing`` of ``hashes`` min-hashes.

    With the defaults, 50-word passages that differ in one word are near-duplicates. Candidate
    recall is 98% for these, higher for longer passages, and 100% for exact duplicates.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    agreeing: int = 3

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.passage_words - self.shingle_words + 1


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, Intervals]:
    """Return the hashes of a batch's word shingles and each text's index range within them."""
    words = split_words(texts, WHITESPACE)
    vocabulary, codes = build_vocabulary(words.spelled)
    starts = words.bounds[:-1]
    ends = np.maximum(words.bounds[1:] - shingle_words + 1, starts)
    return rolling_hashes(word_hashes(vocabulary)[codes], shingle_words), (starts, ends)


def compact_windows(
    hashes: np.ndarray, text_ranges: Intervals, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``(text_ids, left, centre, right)`` for subtrees spanning at least ``width`` hashes.

    The subtree rooted at ``centre`` spans ``[left, right)``. Hashes are compared by their upper 32
    bits, with ties broken by the earliest position.
    """
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    # The roots of these subtrees are exactly the sliding-window minima for this width.
    minima, span = keys, 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    text_ids, window_starts = expand_intervals(
        text_ranges[0], text_ranges[1] - width + 1
    )
    minima = minima[window_starts]
    roots = np.flatnonzero(flag_run_starts(minima))
    text_ids = text_ids[roots]
    centre = (minima[roots] & 0xFFFFFFFF).astype(np.int64)

    prev_smaller, next_smaller = _nearest_ancestors(minima[roots].tolist())
    left = np.maximum(np.append(centre, -1)[prev_smaller] + 1, text_ranges[0][text_ids])
    right = np.minimum(
        np.append(centre, len(hashes))[next_smaller], text_ranges[1][text_ids]
    )
    return text_ids, left, centre, right


def _nearest_ancestors(values: list[int]) -> tuple[list[int], list[int]]:
    """Find each Cartesian tree node's nearest left and right ancestors using a monotonic stack."""
    left, right, stack = [], [-1] * len(values), []
    for node, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = node
        left.append(stack[-1] if stack else -1)
        stack.append(node)
    return left, right

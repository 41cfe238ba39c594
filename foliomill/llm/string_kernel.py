"""The gap-weighted subsequence kernel between words and a fixed set of landmark words.

See Lodhi et al., "Text classification using string kernels" (2002). The similarity of two words is
based on their shared three-character subsequences, each down-weighted for the characters that it
skips. "idiot" and "idxiot" therefore remain similar, unlike with contiguous character n-grams.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foliomill.llm.arrays import offsets_to_segment_ids, flag_run_starts
from foliomill.llm.words import to_code_points

GAP_DECAY, MOST_SKIPPED = 0.6, 2
# The normalised kernel is raised to this power to suppress weak similarities.
DEGREE = 3

_CODE_POINT_BITS = 21
_SUBSEQUENCE_BATCH_SIZE = 2**13
# A subsequence that crosses the boundary of two joined words extends at most this far into either.
_BOUNDARY_WIDTH = MOST_SKIPPED + 2
_CLASS_BITS = 6
# More landmark groups give a tighter upper bound, at proportionally higher cost.
_GROUPS = 32
# Upper bounds are scaled by this factor, which far exceeds any float32 rounding error.
_ROUNDING_ALLOWANCE = 1.01


class LandmarkKernel:
    """Computes kernel values against the landmarks using an inverted index of their subsequences."""

    def __init__(self, landmarks: pa.Array):
        self.size = len(landmarks)
        self._alphabetical = pc.sort_indices(landmarks).to_numpy()
        empty = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        features = [
            (word_ids[rows], keys, weights)
            for word_ids, rows, keys, weights, _ in _iter_subsequence_features(
                landmarks
            )
        ]
        landmark_ids, keys, weights = map(np.concatenate, zip(empty, *features))
        order = np.argsort(keys, kind="stable")
        self._landmark = landmark_ids[order]
        self._weights = weights[order]
        self._keys, self._first, self._counts = np.unique(
            np.append(keys[order], np.iinfo(np.int64).max),
            return_index=True,
            return_counts=True,
        )

    def blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word indices and their kernel values against every landmark."""
        return (
            (word_ids, values) for word_ids, values, _ in self._blocks_and_norms(words)
        )

    def _blocks_and_norms(self, words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for word_ids, rows, keys, weights, norms in _iter_subsequence_features(words):
            key_indices = np.searchsorted(self._keys, keys)
            counts = np.where(
                self._keys[key_indices] == keys, self._counts[key_indices], 0
            )
            postings = np.repeat(
                self._first[key_indices] - np.cumsum(counts) + counts, counts
            )
            postings += np.arange(len(postings))
            flat_indices = (
                np.repeat(rows * self.size, counts) + self._landmark[postings]
            )
            products = np.repeat(weights, counts) * self._weights[postings]
            cosines = np.bincount(
                flat_indices, products, len(word_ids) * self.size
            ).astype(np.float32)
            values = reduce(np.multiply, [cosines] * DEGREE)
            yield word_ids, values.reshape(len(word_ids), self.size), norms

    def values(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with a row per word and a column per landmark."""
        matrix = np.zeros((len(words), self.size), np.float32)
        for word_ids, values in self.blocks(words):
            matrix[word_ids] = values
        return matrix

    def weighted(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by per-landmark coefficients without materializing it."""
        scores = np.zeros(len(words))
        for word_ids, values in self.blocks(words):
            scores[word_ids] = np.einsum(
                "ij,j->i", values, coefficients.astype(np.float32)
            )
        return scores

    def weights_and_pulls(
        self, words: pa.Array, coefficients: np.ndarray
    ) -> np.ndarray:
        """Return two rows: each word's ``weighted`` score and its projection norm.

        See ``JoinedWordUpperBound`` for the definition of the projection norm.
        """
        result = np.zeros((2, len(words)))
        coefficients = coefficients.astype(np.float32)
        positive_coefficients = np.maximum(coefficients, 0)
        for word_ids, values, norms in self._blocks_and_norms(words):
            result[0, word_ids] = np.einsum("ij,j->i", values, coefficients)
            result[1, word_ids] = (
                np.einsum("ij,j->i", values, positive_coefficients) ** (1 / DEGREE)
                * norms
            )
        return result

    def subsequence_pulls(
        self, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the landmark subsequences' code points (in three rows) and projection norms.

        The norms have a row per subsequence and a column per group of alphabetically consecutive
        landmarks.
        """
        positive_landmarks = self._alphabetical[coefficients[self._alphabetical] > 0]
        group_ids = np.zeros(self.size, int)
        group_ids[positive_landmarks] = (
            np.arange(len(positive_landmarks))
            * _GROUPS
            // max(len(positive_landmarks), 1)
        )
        terms = np.maximum(coefficients, 0)[self._landmark] * self._weights**DEGREE
        sums = np.zeros((len(self._keys) - 1, _GROUPS), np.float32)
        np.add.at(
            sums,
            (offsets_to_segment_ids(self._first), group_ids[self._landmark]),
            terms,
        )
        shifts = _CODE_POINT_BITS * np.array([[2], [1], [0]])
        return self._keys[:-1] >> shifts & 2**_CODE_POINT_BITS - 1, sums ** (1 / DEGREE)


class JoinedWordUpperBound:
    """A cheap upper bound on the weighted kernel value of two concatenated words.

    The *projection norm* (``pulls`` in method and attribute names) of a set of subsequences is the
    ``DEGREE``-norm of their inner products with the landmarks, weighted by the positive
    coefficients. Each subsequence of a joined word lies in one of the two words or crosses their
    boundary, so by the triangle inequality its projection norm is at most the sum over those parts.
    """

    def __init__(self, kernel: LandmarkKernel, coefficients: np.ndarray):
        code_points, projection_norms = kernel.subsequence_pulls(coefficients)
        alphabet = np.unique(code_points)
        # Class 0 is for characters in no landmark. Characters that share a class use their maximum.
        self._classes = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._classes[alphabet] = 1 + np.arange(len(alphabet)) % (2**_CLASS_BITS - 1)
        keys, rows = np.unique(
            _class_key(*self._classes[code_points]), return_inverse=True
        )
        # Row 0 is for the subsequences that are in no landmark.
        self._rows = np.zeros(2 ** (3 * _CLASS_BITS), np.int32)
        self._rows[keys] = 1 + np.arange(len(keys))
        self._group_pulls = np.zeros((1 + len(keys), _GROUPS), np.float32)
        np.maximum.at(self._group_pulls, 1 + rows, projection_norms)
        self._pulls = np.linalg.norm(self._group_pulls, DEGREE, axis=1)[self._rows]

    def of_pairs(
        self,
        words: pa.Array,
        projection_norms: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound for each pair of indices into ``words`` and ``projection_norms``."""
        code_points, space_positions = to_code_points(words)
        classes = self._classes.take(code_points, mode="clip")
        lengths = np.diff(space_positions)
        offsets = np.arange(_BOUNDARY_WIDTH)[:, None]
        suffixes = classes.take(space_positions[1:] - 1 - offsets, mode="clip") * (
            offsets < lengths
        )
        prefixes = classes.take(space_positions[:-1] + 1 + offsets, mode="clip") * (
            offsets < lengths
        )
        boundary = [*suffixes[::-1].take(left, axis=1), *prefixes.take(right, axis=1)]
        norm_bounds = (projection_norms[left] + projection_norms[right]).astype(
            np.float32
        )
        positions, decays = _subsequence_patterns(2 * _BOUNDARY_WIDTH)
        for pattern, decay in zip(positions.T, decays.tolist()):
            if pattern[0] < _BOUNDARY_WIDTH <= pattern[2]:
                norm_bounds += decay * self._pulls.take(
                    _class_key(*(boundary[i] for i in pattern))
                )
        joined_lengths = lengths[left] + lengths[right]
        min_norms = np.array(
            [_min_norm(n) for n in range(joined_lengths.max(initial=0) + 1)]
        )
        return _ROUNDING_ALLOWANCE * reduce(
            np.multiply, [norm_bounds / min_norms[joined_lengths]] * DEGREE
        )

    def of_joined(self, words: pa.Array) -> np.ndarray:
        """Return a tighter but more expensive upper bound for already concatenated pairs.

        Projection norms are summed only within each landmark group, so weak similarity to several
        unrelated landmarks adds little to the bound.
        """
        code_points, space_positions = to_code_points(words)
        classes = self._classes.take(code_points, mode="clip")
        upper_bounds = np.zeros(len(words))
        for word_ids, batch_classes, positions, decays in _batch_by_word_length(
            classes, space_positions
        ):
            rows = self._rows.take(_class_key(*batch_classes[positions]))
            weights = (decays / _min_norm(len(batch_classes))).astype(np.float32)
            group_norms = np.tensordot(weights, self._group_pulls.take(rows, axis=0), 1)
            upper_bounds[word_ids] = reduce(np.multiply, [group_norms] * DEGREE).sum(
                axis=1
            )
        return _ROUNDING_ALLOWANCE * upper_bounds


def _class_key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return (first << _CLASS_BITS | second) << _CLASS_BITS | third


@cache
def _min_norm(length: int) -> float:
    """Return the feature norm of a word of this length with no repeated subsequences."""
    return np.linalg.norm(_subsequence_patterns(length)[1])


def _iter_subsequence_features(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse features as ``(word_ids, rows, keys, weights, norms)``, batched by word length.

    Each word is padded with a space at either end, and its subsequence weights are L2-normalised.
    ``norms`` holds the norms before normalisation.
    """
    for word_ids, code_points, positions, decays in _batch_by_word_length(
        *to_code_points(words)
    ):
        first, second, third = code_points.astype(int)[positions]
        keys = ((first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third).T
        order = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, order, axis=1).ravel()
        rows = np.repeat(np.arange(len(word_ids)), len(decays))
        run_starts = np.flatnonzero(flag_run_starts(rows, keys))
        rows = rows[run_starts]
        weights = np.add.reduceat(decays[order].ravel(), run_starts)
        norms = np.sqrt(np.bincount(rows, weights**2))
        yield word_ids, rows, keys[run_starts], weights / norms[rows], norms


def _batch_by_word_length(
    codes: np.ndarray, space_positions: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of equal-length words: indices, a column of codes per word, and patterns."""
    lengths = np.diff(space_positions) + 1
    for length in np.unique(lengths):
        positions, decays = _subsequence_patterns(length)
        same_length_ids = np.flatnonzero(lengths == length)
        batch_size = max(_SUBSEQUENCE_BATCH_SIZE // len(decays), 1)
        for start in range(0, len(same_length_ids), batch_size):
            word_ids = same_length_ids[start : start + batch_size]
            yield word_ids, codes.take(
                space_positions[word_ids] + np.arange(length)[:, None]
            ), positions, decays


def _subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the three positions and decay weight of every subsequence in a word of this length."""
    gaps = [
        pair
        for pair in product(range(MOST_SKIPPED + 1), repeat=2)
        if sum(pair) <= MOST_SKIPPED
    ]
    patterns = [np.array([[0], [1 + gap1], [2 + gap1 + gap2]]) for gap1, gap2 in gaps]
    positions = np.hstack(
        [pattern + np.arange(length - pattern[2, 0]) for pattern in patterns]
    )
    return positions, GAP_DECAY ** (positions[2] - positions[0] - 2)

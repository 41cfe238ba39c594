"""The FM-index of one training shard. See Ferragina and Manzini, "Indexing compressed text"."""

import numpy as np

from foliomill.llm.arrays import Intervals, lengths_to_offsets, flag_run_starts
from foliomill.llm.wavelet import BitVector, WaveletMatrix


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the sequence.

    Each row corresponds to one suffix, in sorted order. The index stores the Burrows-Wheeler
    transform in a wavelet matrix, and samples the suffix array every ``sample_every`` positions
    of the text.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._preceding = WaveletMatrix.of(text[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(text))
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Intervals:
        """Return the row range matching each phrase ``symbols[start:end]``, using backward search.

        Symbols absent from the indexed sequence may be passed as any out-of-range value, e.g. -1.
        """
        is_known = (symbols > 0) & (symbols < len(self._first_row) - 1)
        unknown_cumsum = lengths_to_offsets(~is_known)
        rows = np.zeros((2, len(starts)), np.int64)
        active = np.flatnonzero(
            (unknown_cumsum[ends] == unknown_cumsum[starts]) & (starts < ends)
        )
        rows[1, active] = self._preceding.length
        n_matched = 0
        while len(active):
            n_matched += 1
            rows[:, active] = self._step_back(
                symbols[ends[active] - n_matched], rows[:, active]
            )
            has_more_symbols = ends[active] - starts[active] > n_matched
            active = active[has_more_symbols & (rows[0, active] < rows[1, active])]
        return rows[0], rows[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        n_steps = 0
        while len(active):
            sampled = self._sampled.at(rows)
            positions[active[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + n_steps
            )
            active = active[~sampled]
            rows = rows[~sampled]
            n_steps = n_steps + 1
            rows = self._step_back(self._preceding.access(rows), rows)
        return positions

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_row[symbols] + self._preceding.rank(symbols, rows)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end in a unique 0 sentinel.

    The first pass sorts by as many symbols as fit into 63 bits. Later passes sort only the suffixes
    that are still tied, so ordinary prose needs just two passes.
    """
    symbol_bits = int(text.max(initial=1)).bit_length()
    prefix_length = 63 // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(len(text) - offset, 0)] |= text[offset:]
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.empty_like(keys)
    while True:
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_run_start = flag_run_starts(keys[order])
        ranks[suffixes[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied):
            return suffixes
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2

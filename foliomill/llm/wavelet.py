"""Bit vectors with rank and select, and a wavelet matrix built on them.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). It is a wavelet tree stored level by
level: plane ``i`` holds the ``i``-th most significant bit of every symbol, after the symbols have
been stably partitioned by each earlier bit. All queries are vectorised: they take arrays and
return one result per element.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from foliomill.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 256
# Partition symbols in chunks of this size so that the working set fits in the CPU cache.
_CHUNK_SIZE = 2**15


class BitVector:
    """A packed bit vector. The rank/select directory is built lazily and adds 25% space overhead."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Pack booleans into whole blocks, with at least one bit of padding."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"))

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of set bits before each block, and before each word within its block."""
        popcounts = np.bitwise_count(self.words).reshape(-1, _BLOCK_BITS // 64)
        word_ranks = np.cumsum(popcounts, axis=1) - popcounts
        return (
            lengths_to_offsets(popcounts.sum(axis=1)).astype(np.uint32),
            word_ranks.astype(np.uint8).ravel(),
        )

    @cached_property
    def ones(self) -> int:
        """The number of set bits."""
        return int(np.bitwise_count(self.words).sum())

    def unpacked(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(
            self.words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_ranks, word_ranks = self._directory
        word_indices = positions >> 6
        lower_bits = (
            self.words[word_indices]
            & (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        )
        base_ranks = (
            block_ranks[positions // _BLOCK_BITS].astype(np.int64)
            + word_ranks[word_indices]
        )
        return base_ranks + np.bitwise_count(lower_bits)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        cumulative_ones = self._directory[0].astype(np.int64)
        block_ranks = (
            cumulative_ones
            if bit
            else np.arange(len(cumulative_ones)) * _BLOCK_BITS - cumulative_ones
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS // 2
        while step:
            probes = positions + step
            probe_ranks = self.rank(probes) if bit else probes - self.rank(probes)
            positions = np.where(probe_ranks <= ranks, probes, positions)
            step = step // 2
        return positions


class WaveletMatrix:
    """A sequence of fewer than 2³² non-negative symbols, using one bit per symbol per plane."""

    def __init__(self, planes: list[BitVector], length: int):
        self.planes, self.length = planes, length

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletMatrix:
        """Build a matrix with one plane per bit of the largest symbol."""
        max_symbol = int(symbols.max(initial=1))
        level, planes = symbols.astype(np.min_scalar_type(max_symbol), copy=False), []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = level & (1 << shift) != 0
            planes.append(BitVector.of(bits))
            masks = (~bits, bits)
            level = np.concatenate(
                [
                    level[chunk].compress(mask[chunk])
                    for mask in masks
                    for chunk in _chunk_slices(len(bits))
                ]
            )
        return cls(planes, len(symbols))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview, length: int) -> WaveletMatrix:
        """Deserialize the output of ``to_bytes`` for a sequence of the given length."""
        words_per_plane = (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 64
        return cls(
            list(
                map(BitVector, np.frombuffer(data, "<u8").reshape(-1, words_per_plane))
            ),
            length,
        )

    def to_bytes(self) -> bytes:
        """Serialize the planes as little-endian 64-bit words, most significant plane first."""
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def symbols(self) -> np.ndarray:
        """Decode the full sequence by reversing the partitioning, from the last plane to the first."""
        level = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            level[self.length - plane.ones :] |= 1 << shift
            bits = plane.unpacked(self.length)
            parent_level = np.empty_like(level)
            offset = 0
            for mask in (~bits, bits):
                for chunk in _chunk_slices(self.length):
                    positions = np.flatnonzero(mask[chunk])
                    parent_level[chunk][positions] = level[
                        offset : offset + len(positions)
                    ]
                    offset += len(positions)
            level = parent_level
        return level

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = symbols << 1 | bits
            positions = self._below(plane, bits, positions)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = self._below(plane, symbols >> shift & 1, bounds)
        return np.where(symbols >> len(self.planes) == 0, bounds[1] - bounds[0], 0)

    def count(self, symbols: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol in the full sequence."""
        return self.rank(symbols, np.full(len(symbols), self.length))

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Locate a symbol's occurrences by zero-based rank. Ranks must be less than its ``count``."""
        bits = [
            bool(symbol >> shift & 1) for shift in reversed(range(len(self.planes)))
        ]
        start = np.zeros(1, np.int64)
        for bit, plane in zip(bits, self.planes):
            start = self._below(plane, bit, start)
        positions = start + ranks
        for bit, plane in zip(reversed(bits), reversed(self.planes)):
            positions = plane.select(bit, positions - (self.length - plane.ones) * bit)
        return positions

    def _below(
        self, plane: BitVector, bits: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions to the next plane, where zeros are ordered before ones."""
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.length - plane.ones + ones_before, positions - ones_before
        )


def _chunk_slices(length: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length + 1, _CHUNK_SIZE)
    ]

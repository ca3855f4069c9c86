"""Store token ids as bit planes that support access, rank and select queries without unpacking.

Based on Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). Each plane holds one bit of every
symbol, most significant first, with the symbols stably sorted by the bits of the preceding planes.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from pulsefold.llm.batches import counts_to_offsets


class _BitVector:
    """A bit vector packed into 64-bit words, with the cumulative popcount before each word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words = words
        self.ones_before = counts_to_offsets(np.bitwise_count(words))
        self.zeros = size - self.ones_before[-1]

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6].view(np.int64) >> (positions & 63)) & 1

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map `positions` with the given `bits` to positions in the next plane, using rank."""
        preceding_bits = self.words[positions >> 6] & (~(-1 << (positions & 63))).view(
            np.uint64
        )
        ones = self.ones_before[positions >> 6] + np.bitwise_count(preceding_bits)
        return np.where(bits, self.zeros + ones, positions - ones)

    def ascend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Invert `descend`, using select."""
        ranks = positions - self.zeros * bit
        word_ranks = (
            self.ones_before
            if bit
            else 64 * np.arange(len(self.words) + 1) - self.ones_before
        )
        word_indices = np.searchsorted(word_ranks, ranks, side="right") - 1
        unpacked = np.unpackbits(
            self.words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        prefix_counts = np.cumsum(unpacked == bit, axis=1, dtype=np.uint8)
        return 64 * word_indices + np.argmax(
            prefix_counts > (ranks - word_ranks[word_indices])[:, None], axis=1
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `size` tokens, each encoded as its index in the `alphabet` of distinct tokens."""

    size: int
    alphabet: np.ndarray
    planes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        is_present = np.bincount(tokens) > 0
        alphabet = np.flatnonzero(is_present).astype("<u4")
        symbols = (np.cumsum(is_present) - is_present).astype(
            np.min_scalar_type(len(alphabet))
        )[tokens]
        levels = max(len(alphabet) - 1, 0).bit_length()
        planes = np.zeros((levels, len(tokens) // 64 + 1), "<u8")
        for plane, shift in zip(planes, reversed(range(levels))):
            bits = symbols & (1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(len(tokens), alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode the full token sequence."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.size, bitorder="little"
            )
            zeros = np.flatnonzero(bits == 0)
            ones = np.flatnonzero(bits == 1)
            unsorted = np.empty_like(symbols)
            unsorted[zeros] = symbols[: len(zeros)]
            unsorted[ones] = symbols[len(zeros) :] | (1 << shift)
            symbols = unsorted
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at `positions`."""
        positions = np.asarray(positions, np.int64)
        symbols = np.zeros_like(positions)
        for plane in self._indexed_planes:
            bits = plane.bits(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the half-open range [`start`, `end`)."""
        lower, upper = self._bottom_range(
            token, start, self.size if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.arange(*self._bottom_range(token, 0, self.size))
        for plane, bit in reversed(self._path(token)):
            positions = plane.ascend(positions, bit)
        return positions

    @cached_property
    def _indexed_planes(self) -> list[_BitVector]:
        return [_BitVector(words, self.size) for words in self.planes]

    def _path(self, token: int) -> list[tuple[_BitVector, int]]:
        symbol = int(np.searchsorted(self.alphabet, token))
        bits = (symbol >> shift & 1 for shift in reversed(range(len(self.planes))))
        return list(zip(self._indexed_planes, bits))

    def _bottom_range(self, token: int, start: int, end: int) -> np.ndarray:
        """Return the contiguous range that the token's occurrences map to below the last plane."""
        bounds = np.array([start, end if token in self.alphabet else start])
        for plane, bit in self._path(token):
            bounds = plane.descend(bounds, bit)
        return bounds

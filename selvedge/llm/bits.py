"""A packed bit vector with constant-time rank queries."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitVector:
    """Bits packed into 64-bit words, with a prefix popcount for each word. Queries take arrays of positions."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.ones = int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        # Pad with at least one bit so that rank is also defined one position past the end.
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        return cls(np.packbits(padded, bitorder="little").tobytes())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )

"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorised backward search."""

from __future__ import annotations

import numpy as np

from selvedge.llm.bits import BitVector

# Terminates each indexed text. All other symbols are positive, and matches never span a separator.
SEPARATOR = 0


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._length = len(symbols)
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            self._levels.append(BitVector.of(is_set))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols in the sequence plus the count of equal symbols before each position."""
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            positions = np.where(
                symbols >> bit & 1, ones + (self._length - level.ones), positions - ones
            )
        return np.where(symbols >> len(self._levels), self._length, positions)


class FMIndex:
    """The Burrows-Wheeler transform of a set of texts in a wavelet tree. The texts and suffix array are not stored.

    Args:
        symbols: The concatenated texts, each followed by a separator.
        is_duplicated: Per-symbol flag marking texts that represent multiple copies. Matches in them count twice.
    """

    def __init__(self, symbols: np.ndarray, is_duplicated: np.ndarray):
        suffix_array = _build_suffix_array(symbols)
        self._length = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._doubled = BitVector.of(is_duplicated[suffix_array])

    def matching_statistics(self, query: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each end, return the length of the longest suffix of ``query[:end]`` found at least twice in the index.

        ``query`` must end with a separator. Each step of the backward search extends all active matches by one symbol.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._length]], len(ends), axis=1)
        while len(active):
            symbols = query[ends[active] - lengths[active] - 1]
            intervals = self._preceding.sorted_rank(symbols, intervals)
            lower, upper = intervals + self._doubled.rank(intervals)
            is_repeated = (upper - lower >= 2) & (symbols != SEPARATOR)
            active = active[is_repeated]
            intervals = intervals.compress(is_repeated, axis=1)
            lengths[active] += 1
        return lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Separators rank by position, so the longest text bounds the pass count."""
    separator_counts = np.cumsum(symbols == SEPARATOR)
    ranks = np.where(
        symbols == SEPARATOR, separator_counts, symbols + separator_counts[-1]
    )
    width = 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -width)
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order], prepend=-1) != 0
        if is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
        width *= 2

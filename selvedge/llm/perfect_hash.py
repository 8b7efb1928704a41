"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from selvedge.llm.bits import BitVector

# Bits allocated per remaining key at each level. The total across all levels is about 3.3 bits per key.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 128-bit keys, given as rows of two 64-bit integers, to the slots 0 to n - 1.

    Each level hashes the remaining keys into a bit array and sets the bits of those that do not collide. A key's
    slot is the rank of its bit.
    """

    level_sizes: list[int]
    bits: BitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys) + 64
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            BitVector.of(np.concatenate([np.zeros(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _positions(keys[pending], level, size)
            is_hit = self.bits.at(positions)
            slots[pending[is_hit]] = self.bits.rank(positions[is_hit])
            pending, offset = pending[~is_hit], offset + size
            if not len(pending):
                break
        return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    high, low = keys.view(np.uint64).T
    return (_mix_bits(_mix_bits(high + level) ^ low) % size).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # Shifts and multipliers are from the SplitMix64 finalizer.
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

"""A minimal perfect hash that maps `n` 64-bit keys to the slots 0 to `n - 1`.

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are
rehashed into a smaller bit array at the next level. A key's slot is the rank of its bit, i.e. the
number of set bits before it (Limasset et al., 2017). This uses under four bits per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from earnlens.llm.arrays import sizes_to_offsets

# Keys per 64-bit word at each level. At this load factor, about 60% of keys have no collision.
_KEYS_PER_WORD = 32
# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PerfectHash:
    """`levels` holds each level's bit array as 64-bit words. `keys` holds the key in each slot."""

    def __init__(self, levels: Sequence[np.ndarray], keys: np.ndarray):
        self.levels, self.keys = levels, keys
        self._set_before, total = [], 0
        for words in levels:
            self._set_before.append(
                total + sizes_to_offsets(np.bitwise_count(words.view(np.uint64)))
            )
            total = self._set_before[-1][-1]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash. It depends only on the set of keys, so task retries are deterministic."""
        remaining = np.unique(keys.astype(np.int64))
        levels, assigned_keys = [], [remaining[:0]]
        while len(remaining):
            num_bits = 64 * -(-len(remaining) // _KEYS_PER_WORD)
            positions = _bit_positions(remaining, len(levels), num_bits)
            bitmap = np.bincount(positions, minlength=num_bits) == 1
            collision_free = bitmap[positions]
            levels.append(np.packbits(bitmap, bitorder="little").view("<i8"))
            assigned_keys.append(
                remaining[collision_free][positions[collision_free].argsort()]
            )
            remaining = remaining[~collision_free]
        return cls(levels, np.concatenate(assigned_keys))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 for an unknown key.

        An unknown key can hash to a set bit, so every match is verified against the stored key.
        """
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            word_idx, bit_idx = np.divmod(
                _bit_positions(keys[pending], level, 64 * len(words)), 64
            )
            # Shift the key's bit to the most significant position, keeping only the preceding bits.
            shifted = words.view(np.uint64)[word_idx] << (63 - bit_idx).astype(
                np.uint64
            )
            is_hit = shifted >> 63 == 1
            ranks = (
                self._set_before[level][word_idx[is_hit]]
                + np.bitwise_count(shifted[is_hit])
                - 1
            )
            slots[pending[is_hit]] = np.where(
                self.keys[ranks] == keys[pending[is_hit]], ranks, -1
            )
            pending = pending[~is_hit]
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64(_INCREMENT * (level + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
    return ((mixed >> 32) * np.uint64(num_bits) >> 32).astype(np.int64)

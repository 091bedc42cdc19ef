"""Alphabet reduction, which makes a word's one-edit neighbourhood small enough to enumerate.

Letters are hashed to a few symbols. Two words at edit distance 1 are at most one edit apart after
reduction, so looking up a word's reduced neighbours has no false negatives (Boytsov, 2011). A word
of `n` letters has about `2 * n * symbols` reduced neighbours, regardless of the original alphabet.

A reduced word is identified by a polynomial hash of its symbols, from which each neighbour's hash
is derived in constant time. Collisions are filtered out by comparing the original letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnlens.llm.arrays import (
    common_prefix_lengths,
    enumerate_segments,
    sizes_to_offsets,
)
from earnlens.llm.batches import TextBatch

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_BASE_INVERSE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))


class ReducedWords:
    """A batch of non-empty words, with lengths in code points (`sizes`) and hashes (`codes`)."""

    def __init__(self, words: pa.Array, symbols: int):
        text = TextBatch.of(words).data.tobytes().decode()
        self._letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._offsets = sizes_to_offsets(self.sizes)
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
        self._powers = np.cumprod(np.full(self.sizes.max() + 1, _HASH_BASE))

        reduced = (self._letters * _HASH_BASE >> 32) % np.uint64(symbols) + 1
        self._sums = np.zeros(len(reduced) + 1, np.uint64)
        np.cumsum(
            reduced * self._powers[enumerate_segments(self.sizes)[1]],
            out=self._sums[1:],
        )
        self.codes = np.diff(self._sums[self._offsets])

    def neighbours(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the hashes of all single edits, with one column per (word, position) pair.

        The edits are the deletion, every substitution, and every insertion before the position. A
        letter can be replaced by another with the same symbol, so the word's own hash is included.
        """
        starts = self._offsets[rows]
        ends = self._offsets[rows + 1]
        prefix = self._sums[starts + positions] - self._sums[starts]
        suffix = self._sums[ends] - self._sums[np.minimum(starts + positions + 1, ends)]
        with_symbol = prefix + self._alphabet * self._powers[positions]
        shifted = (self.codes[rows] - prefix) * _HASH_BASE
        return np.vstack(
            [
                prefix + suffix * _HASH_BASE_INVERSE,
                with_symbol + suffix,
                with_symbol + shifted,
            ]
        )

    def place_of_edit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each word pair's first mismatch position, or -1 if its edit distance is not 1."""
        sizes = self.sizes[left], self.sizes[right]
        min_len = np.minimum(*sizes)
        max_len = np.maximum(*sizes)
        prefix_len = common_prefix_lengths(
            self._letters, self._offsets[left], self._offsets[right], min_len
        )
        suffix_len = np.where(max_len - min_len <= 1, max_len - prefix_len - 1, -1)
        left_suffix_start = self._offsets[left] + prefix_len + (sizes[0] == max_len)
        right_suffix_start = self._offsets[right] + prefix_len + (sizes[1] == max_len)
        match_len = common_prefix_lengths(
            self._letters, left_suffix_start, right_suffix_start, suffix_len
        )
        return np.where(match_len == suffix_len, prefix_len, -1)

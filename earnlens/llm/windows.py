"""Split texts into passages so that identical windows always fall in passages with the same key.

A window is a fixed number of consecutive bytes or words. Its key is its minimizer: the minimum hash
of the `spread` overlapping k-mers inside it, which depends only on the window's content. Adjacent
windows share most k-mers and tend to have the same key (Roberts et al., 2004). A passage is the
text covered by a run of such windows. A larger spread gives fewer passages, and a smaller one gives
more selective keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import xxhash

from earnlens.llm.arrays import enumerate_segments, run_offsets, sliding_minimum
from earnlens.llm.batches import TextBatch, WordBatch

# An odd multiplier for the rolling hash: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 2**15


class Passages(NamedTuple):
    """Each passage's key, the row index of its text, and its range in the batch's symbol array.

    A passage is `periodic` if its minimizer occurs in it more than once. Only periodic passages
    can contain duplicate windows.
    """

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `width` bytes, or of `width` words regardless of whitespace."""

    width: int
    unit: Literal["bytes", "words"]

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a window cannot be empty")

    def hashed(self, texts: TextBatch) -> TextBatch:
        """Encode texts as symbols that are consistent across tasks: bytes or word hashes."""
        if self.unit == "bytes":
            return texts
        words = WordBatch.of(texts)
        hashes = map(xxhash.xxh3_64_intdigest, words.values.dictionary.to_numpy(False))
        return TextBatch(
            np.fromiter(hashes, np.uint64).take(words.values.indices), words.offsets
        )

    def numbered(self, texts: TextBatch) -> TextBatch:
        """Encode texts as small, collision-free symbols: bytes or integer word IDs.

        Word IDs are shuffled. In order of first appearance, new words would form long ascending
        runs, which induced sorting can only process one suffix at a time.
        """
        if self.unit == "bytes":
            return texts
        words = WordBatch.of(texts)
        word_ids = np.random.default_rng(0).permutation(len(words.values.dictionary))
        return TextBatch(
            word_ids.astype(np.int32).take(words.values.indices), words.offsets
        )

    def passages(self, hashed_texts: TextBatch, spread: int) -> Passages:
        """Group all windows of `hashed_texts` into passages of at most `spread` windows each."""
        symbols, offsets = hashed_texts
        run_starts, run_keys, ties = self._runs_of_equal_keys(symbols, spread)
        # Windows starting at or after these positions would extend past the end of their text.
        start_limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([run_starts, offsets, start_limits]))
        rows = np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1
        window_counts = np.where(
            boundaries[:-1] < start_limits[rows], np.diff(boundaries), 0
        )

        run_ids, index_in_run = enumerate_segments(-(-window_counts // spread))
        starts = boundaries[run_ids] + index_in_run * spread
        last_starts = np.minimum(starts + spread, boundaries[run_ids + 1]) - 1
        keys = run_keys[np.searchsorted(run_starts, starts, side="right") - 1]
        periodic = ties.searchsorted(starts, side="right") < ties.searchsorted(
            last_starts, side="right"
        )
        return Passages(
            keys.view(np.int64),
            rows[run_ids],
            starts,
            last_starts + self.width,
            periodic,
        )

    def _runs_of_equal_keys(
        self, symbols: np.ndarray, spread: int
    ) -> tuple[np.ndarray, ...]:
        """Return run starts, run keys, and the windows whose last k-mer ties the previous key."""
        kmer_size = self.width - spread + 1
        chunk_size = _WINDOWS_PER_BATCH + self.width
        powers = np.cumprod(np.full(chunk_size, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(chunk_size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        ) * np.uint64(_HASH_BASE)

        chunk_results = [
            (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
        ]
        for chunk_start in range(0, len(symbols) - self.width + 1, _WINDOWS_PER_BATCH):
            chunk = symbols[chunk_start : chunk_start + chunk_size]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[kmer_size:] - prefix_sums[:-kmer_size]
            ) * inverse_powers[: len(prefix_sums) - kmer_size]
            minimizers = sliding_minimum(hashes, spread)
            change_points = run_offsets(minimizers)[:-1]
            ties = 1 + np.flatnonzero(hashes[spread:] == minimizers[:-1])
            chunk_results.append(
                (
                    chunk_start + change_points,
                    minimizers[change_points],
                    chunk_start + ties,
                )
            )
        starts, keys, ties = map(np.concatenate, zip(*chunk_results))
        change_points = run_offsets(keys)[:-1]
        return starts[change_points], keys[change_points], ties


def byte_ranges(
    texts: TextBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_word_range: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte or word ranges within the given `rows` to byte offsets into `texts.data`."""
    byte_starts = texts.offsets[rows] + starts
    byte_ends = texts.offsets[rows] + ends
    if is_word_range.any():
        words = WordBatch.of(texts)
        word_offsets = words.offsets[rows[is_word_range]]
        byte_starts[is_word_range] = words.starts[word_offsets + starts[is_word_range]]
        byte_ends[is_word_range] = words.ends[word_offsets + ends[is_word_range] - 1]
    return byte_starts, byte_ends

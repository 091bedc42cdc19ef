"""Utilities for viewing Arrow batches as flat arrays and resizing them to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earnlens.llm.arrays import sizes_to_offsets, run_offsets, split_by_weight

# Texts are processed in slices of about this size so that they fit in the CPU cache.
SLICE_BYTES = 2**19


class TextBatch(NamedTuple):
    """Strings of bytes or other symbols: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBatch:
        """Create a view of a binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
        """Return zero-copy views of the given ranges of the data."""
        return map(
            memoryview(self.data).__getitem__,
            map(slice, starts.tolist(), ends.tolist()),
        )

    def extract(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Copy the given ranges of the data into a new batch with one text per range."""
        data = np.frombuffer(b"".join(self.ranges(starts, ends)), self.data.dtype)
        return TextBatch(data, sizes_to_offsets(ends - starts))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


class WordBatch(NamedTuple):
    """The words in a batch of texts, their byte ranges, and each text's first word index."""

    values: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> WordBatch:
        """Split on ASCII whitespace: space, and tab through carriage return."""
        in_word = (texts.data != ord(" ")) & (
            (texts.data < ord("\t")) | (texts.data > ord("\r"))
        )
        return cls.marked(texts, in_word, in_word[:-1] & in_word[1:])

    @classmethod
    def marked(
        cls, texts: TextBatch, in_word: np.ndarray, joins_next: np.ndarray
    ) -> WordBatch:
        """Build words from the `in_word` bytes. `joins_next` marks bytes that do not end a word."""
        joins_previous = np.zeros(len(in_word) + 1, bool)
        joins_previous[1:-1] = joins_next
        joins_previous[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~joins_previous[:-1])
        ends = np.flatnonzero(in_word & ~joins_previous[1:]) + 1
        values = TextBatch(
            texts.data[in_word], sizes_to_offsets(ends - starts)
        ).to_arrow()
        return cls(
            values.dictionary_encode(),
            starts,
            ends,
            np.searchsorted(starts, texts.offsets),
        )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about `size` bytes each, without splitting any text."""
    return split_by_weight(TextBatch.of(texts).offsets, size)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists in `lists.flatten()`, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of the groups in a batch sorted by the numeric columns `keys`."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by `keys` to about `size` bytes per batch, keeping groups intact."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > size:
            combined = pa.concat_batches(buffered)
            offsets = group_offsets(combined, keys)
            *full_chunks, remainder = split_by_weight(
                offsets, max(1, len(combined) * size // buffered_bytes)
            )
            yield from (
                combined[offsets[chunk.start] : offsets[chunk.stop]]
                for chunk in full_chunks
            )
            buffered = [combined[offsets[remainder.start] :]]
            buffered_bytes = buffered[0].nbytes
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

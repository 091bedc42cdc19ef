"""Exact substring deduplication: find long repeated passages in a corpus using suffix arrays.

Spark shards the corpus by content (see `passages`). Each shard's suffixes are sorted in external
memory (see `induced_sort`). Equal windows are then adjacent, so a single scan finds the
duplicates. The sorted symbols are either bytes or whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earnlens.llm.arrays import (
    enumerate_segments,
    sizes_to_offsets,
    run_offsets,
    split_by_weight,
)
from earnlens.llm.batches import TextBatch
from earnlens.llm.frames import deduplicate_by_id
from earnlens.llm.induced_sort import MAX_LCP_CAP, suffix_array
from earnlens.llm.passages import PassageSearch, PassageShard
from earnlens.llm.spans import Spans
from earnlens.llm.spill import Workspace
from earnlens.llm.windows import SlidingWindows

# Symbol 0 terminates a shard and symbol 1 terminates each text in it. Text symbols start at 2.
_TEXT_END, _FIRST_SYMBOL = 1, 2


def find_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**22,
    crowd: int = 128,
    workspace: Workspace = Workspace(),
) -> Spans:
    """Return the spans covered by substrings of `min_bytes` UTF-8 bytes that occur more than once.

    Occurrences may be in the same document and may overlap. All are covered, including the first.
    Matches never cross document boundaries. Null, empty and short texts produce no spans, nor does
    an empty DataFrame. Long texts are not truncated. Rows are deduplicated by id, rows with a null
    id are dropped, and only the id and text columns are read.

    `shard_bytes` and `crowd` control the task size, as in `PassageSearch`, and `workspace` controls
    how much of a task's data is held in memory. None of them affects which bytes are covered.
    """
    search = _build_passage_search(
        SlidingWindows(min_bytes, "bytes"), False, shard_bytes, crowd, workspace
    )
    documents = deduplicate_by_id(documents, id_col)
    return Spans(search.spans(documents, id_col, text_col), documents, id_col, text_col)


def find_shared_words(
    documents: DataFrame,
    min_words: int = 51,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**22,
    crowd: int = 128,
    workspace: Workspace = Workspace(),
) -> Spans:
    """Return the spans covered by `min_words` consecutive words shared with another document.

    Byte-based matching misses passages of short words and copies with different whitespace. Here
    words are split on ASCII whitespace and compared without normalization. All occurrences are
    covered, including the first, but repeats within a single document do not count. Otherwise this
    behaves like `find_repeated_bytes`.
    """
    search = _build_passage_search(
        SlidingWindows(min_words, "words"), True, shard_bytes, crowd, workspace
    )
    documents = deduplicate_by_id(documents, id_col)
    return Spans(search.spans(documents, id_col, text_col), documents, id_col, text_col)


def _build_passage_search(
    windows: SlidingWindows,
    only_across: bool,
    shard_bytes: int,
    crowd: int,
    workspace: Workspace,
) -> PassageSearch:
    if windows.width > MAX_LCP_CAP:
        raise ValueError(f"a window can have {MAX_LCP_CAP} {windows.unit} at most")
    search_shard = partial(
        _find_repeated_spans,
        width=windows.width,
        only_across=only_across,
        workspace=workspace,
    )
    return PassageSearch(windows, search_shard, shard_bytes, crowd)


def _find_repeated_spans(
    shard: PassageShard, width: int, only_across: bool, workspace: Workspace
) -> pa.RecordBatch:
    """Return the spans of windows found at multiple positions (documents, if `only_across`)."""
    classes, num_classes = _assign_window_classes(shard.texts, width, workspace)
    copies, first_doc, last_doc = (
        shard.passages[name].to_numpy() for name in ("copies", "first_doc", "last_doc")
    )
    # Each suffix represents all copies of its passage.
    is_duplicate_passage = last_doc > first_doc if only_across else copies > 1
    terminators_before = (
        np.searchsorted(shard.texts.offsets, shard.starts, side="right") - 1
    )
    window_counts = shard.ends - shard.starts - width + 1

    def iter_window_blocks() -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each window's passage row, start, class and source (document or position)."""
        for block in split_by_weight(sizes_to_offsets(window_counts), workspace.block):
            rows, window_offsets = enumerate_segments(window_counts[block])
            rows += block.start
            starts = shard.starts[rows] + window_offsets
            sources = first_doc[rows] if only_across else starts
            yield rows, starts, classes[starts + terminators_before[rows]], sources

    source_by_class = workspace.zeros(num_classes, np.int64)
    is_repeated = workspace.zeros(num_classes, bool)
    for _, _, class_ids, sources in iter_window_blocks():
        source_by_class[class_ids] = sources
    for rows, _, class_ids, sources in iter_window_blocks():
        is_repeated[
            class_ids[
                is_duplicate_passage[rows] | (sources != source_by_class[class_ids])
            ]
        ] = True
    span_batches = []
    for rows, starts, class_ids, _ in iter_window_blocks():
        repeated = is_repeated[class_ids]
        run_bounds = run_offsets(repeated, rows)
        first, last = (
            bounds[repeated[run_bounds[:-1]]]
            for bounds in (run_bounds[:-1], run_bounds[1:] - 1)
        )
        span_batches.append(
            shard.spans(rows[first], starts[first], starts[last] + width)
        )
    return pa.concat_batches(span_batches)


def _assign_window_classes(
    texts: TextBatch, width: int, workspace: Workspace
) -> tuple[np.ndarray, int]:
    """Group suffixes by their first `width` symbols. Return the class ids and the class count."""
    alphabet_size = _FIRST_SYMBOL + int(texts.data.max()) + 1
    text = _concat_with_terminators(texts, np.min_scalar_type(alphabet_size), workspace)
    suffixes = suffix_array(text, alphabet_size, width, workspace)
    classes = workspace.zeros(len(text), suffixes.positions.dtype)
    num_classes = 0
    for block in workspace.blocks(len(text)):
        running_count = num_classes + np.cumsum(suffixes.shared[block] < width)
        classes[suffixes.positions[block]], num_classes = running_count - 1, int(
            running_count[-1]
        )
    return classes, num_classes


def _concat_with_terminators(
    texts: TextBatch, dtype: np.dtype, workspace: Workspace
) -> np.ndarray:
    symbols = workspace.zeros(len(texts.data) + len(texts.offsets), dtype)
    for block in split_by_weight(texts.offsets, workspace.block):
        start, *ends = texts.offsets[block.start : block.stop + 1]
        shifted = texts.data[start : ends[-1]].astype(dtype) + _FIRST_SYMBOL
        terminated = np.insert(shifted, ends - start, _TEXT_END)
        symbols[start + block.start : ends[-1] + block.stop] = terminated
    return symbols

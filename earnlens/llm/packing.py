"""Pack documents into fixed-capacity training sequences using minimum bin slack.

Chunks of the same length are interchangeable, so packing is planned on a length histogram whose
size is bounded by the capacity, regardless of corpus size. The plan is therefore global, which
avoids leaving half-empty sequences in each partition. Spark tokenises the documents, counts the
chunks and assigns row numbers; each chunk's placement in the plan is derived from its row number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm import bpe
from earnlens.llm.arrays import enumerate_segments, sizes_to_offsets
from earnlens.llm.batches import list_offsets
from earnlens.llm.frames import (
    checkpoint,
    quoted_columns,
    with_global_row_number,
    deduplicate_by_id,
)
from earnlens.llm.vocabulary import Vocabulary


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    *,
    keep_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append `end_id`, and split them into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if `keep_ids` is set, `ids`.
    Only a document's first chunk can be partial, regardless of document length. Null or empty text
    yields just `end_id`. Rows are deduplicated by id, rows with a null id are dropped, and all
    other columns are ignored, whatever their names. Empty input produces no chunks.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return bpe.map_encoded(
        deduplicate_by_id(documents, id_col),
        vocabulary,
        partial(_chunk_batch, capacity=capacity, end_id=end_id, keep_ids=keep_ids),
        f"{schema}, ids array<int>" if keep_ids else schema,
        id_col=id_col,
        text_col=text_col,
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with a `length` and a unique (`doc_id`, `piece`).

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length
    are placed in id order, so the result does not depend on partitioning.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    sort_cols = ["length", "doc_id", "piece"]
    numbered, _ = with_global_row_number(chunks.select(sort_cols), sort_cols, "number")
    placements = numbered.withColumn(
        "place", _sequence_placement(F.col("number"), length_counts, capacity)
    )
    packed = chunks.join(
        placements.select("doc_id", "piece", "place.*"), ["doc_id", "piece"]
    )
    return packed.select(*quoted_columns(chunks), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Pack a length histogram into bins, yielding each combination of lengths and its bin count.

    Each bin takes the longest remaining chunk, which is the hardest to place later (Fleszar and
    Hindi, 2002), plus the combination that best fills the remaining space. That choice stays
    optimal until one of its lengths runs out, so it is repeated as often as the counts allow.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining := +remaining:
        longest = Counter([max(remaining)])
        combination = longest + best_subset_sum(
            remaining - longest, capacity - max(remaining)
        )
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        remaining.subtract(
            {length: count * num_bins for length, count in combination.items()}
        )
        yield combination, num_bins


def best_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the lengths with the largest sum up to `max_sum`. Ties favour those listed first.

    Reachable sums are tracked in a bitset: bit `s` is set if a subset of the lengths seen so far
    sums to `s`.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            if (updated := (reachable | reachable << length) & mask) == reachable:
                break
            steps.append((length, reachable))
            reachable = updated
        if reachable >> max_sum:
            break

    combination = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def _sequence_placement(
    row_number: Column, length_counts: Mapping[int, int], capacity: int
) -> Column:
    """Map a chunk's row number, ordered by length, to its sequence id and offset."""
    groups, num_sequences = [], 0
    for combination, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            groups.append((length, num_sequences, num_bins, count, offset))
            offset += length * count
        num_sequences += num_bins
    # A group holds the chunks of one length that are assigned to one run of identical bins.
    lengths, first_bins, num_bins, counts, offsets = (
        np.array(sorted(groups), np.int64).reshape(-1, 5).T
    )
    group_starts = sizes_to_offsets(num_bins * counts)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(row_numbers: pa.Array) -> pa.Array:
        group_idx = np.searchsorted(group_starts, row_numbers, side="right") - 1
        bin_idx, chunk_idx = np.divmod(
            row_numbers.to_numpy() - group_starts[group_idx], counts[group_idx]
        )
        columns = [
            first_bins[group_idx] + bin_idx,
            offsets[group_idx] + chunk_idx * lengths[group_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_placement(row_number)


def _chunk_batch(
    doc_ids: pa.Array,
    ids: pa.ListArray,
    _: bpe.Codec,
    capacity: int,
    end_id: int,
    keep_ids: bool,
) -> pa.RecordBatch:
    offsets = list_offsets(ids)
    tokens = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx, chunk_idx = enumerate_segments(chunk_counts)
    ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
    starts = np.maximum(ends - capacity, 0)

    chunk_offsets = sizes_to_offsets(ends - starts).tolist()
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids_crc32": [
            zlib.crc32(tokens[start:end])
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        ],
    }
    if keep_ids:
        columns["ids"] = pa.ListArray.from_arrays(chunk_offsets, tokens)
    return pa.record_batch(columns)

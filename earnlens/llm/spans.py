"""Removal of byte or word spans from documents."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.llm.arrays import sizes_to_offsets
from earnlens.llm.batches import TextBatch, list_offsets, text_slices
from earnlens.llm.characters import is_continuation_byte
from earnlens.llm.frames import (
    checkpoint,
    quoted_columns,
    unique_column_name,
    utf8_bytes,
)
from earnlens.llm.windows import byte_ranges

_MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class Spans:
    """Text ranges in `documents`. `rows` holds each span's document `id`, `start` and `end`.

    Offsets are measured in the row's `unit`, either `bytes` or `words`. A word span includes the
    whitespace between its words. Overlapping or adjacent spans are merged on removal.
    """

    rows: DataFrame
    documents: DataFrame
    id_col: str
    text_col: str

    def union(self, other: Spans) -> Spans:
        """Combine these spans with another set of spans over the same documents."""
        columns = ["id", "start", "end", "unit"]
        return replace(
            self, rows=self.rows.select(columns).union(other.rows.select(columns))
        )

    def coverage(self) -> DataFrame:
        """Count the bytes or words `covered` per document and `unit`, for documents with spans."""
        window = Window.partitionBy("id", "unit").orderBy("start")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = F.greatest(
            F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
        )
        totals = (
            self.rows.withColumn("added", newly_covered)
            .groupBy("id", "unit")
            .agg(F.sum("added"))
        )
        return checkpoint(totals).toDF(self.id_col, "unit", "covered")

    def cut(self) -> DataFrame:
        """Return each document's id, its `kept` bytes, and the `removed` ranges with their `bytes`."""

        @F.arrow_udf(
            "kept binary, removed array<struct<start: long, end: long, bytes: binary>>"
        )
        def split_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
            return _remove_spans_in_slices(texts, span_lists, whole_characters=False)

        texts = self.documents.select(self.id_col, utf8_bytes(self.text_col)).toDF(
            "id", "data"
        )
        joined = texts.join(self._per_document(), "id", "left")
        parts = split_texts(_text_if_has_spans("spans", F.col("data")), "spans")
        return joined.withColumn("parts", parts).select(
            F.col("id").alias(self.id_col),
            F.nvl2("spans", "parts.kept", "data").alias("kept"),
            "parts.removed",
        )

    def remove(self) -> DataFrame:
        """Remove every character that overlaps a span, leaving other columns unchanged.

        A text may become empty. Null texts stay null.
        """

        @F.arrow_udf("binary")
        def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
            return _remove_spans_in_slices(
                texts, span_lists, whole_characters=True
            ).field("kept")

        spans_col = unique_column_name(self.documents, "spans")
        spans_by_doc = self._per_document().toDF(self.id_col, spans_col)
        kept_text = strip_spans(
            _text_if_has_spans(spans_col, utf8_bytes(self.text_col)), spans_col
        ).cast("string")
        return (
            self.documents.join(spans_by_doc, self.id_col, "left")
            .withColumn(self.text_col, F.nvl2(spans_col, kept_text, self.text_col))
            .select(quoted_columns(self.documents))
        )

    def _per_document(self) -> DataFrame:
        in_words = (F.col("unit") == "words").alias("in_words")
        span_lists = F.collect_list(F.struct("start", "end", in_words)).alias("spans")
        # A document's spans come from many shards, so map-side partial aggregation would not help.
        return checkpoint(self.rows.repartition("id").groupBy("id").agg(span_lists))


def _text_if_has_spans(spans_col: str, data: Column) -> Column:
    """Replace texts that have no spans with empty bytes to avoid sending them to the Python worker."""
    return F.nvl2(spans_col, data, F.lit(b""))


def _remove_spans_in_slices(
    texts: pa.Array, span_lists: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    slices = text_slices(texts)
    return pa.concat_arrays(
        [
            _remove_spans(TextBatch.of(texts[s]), span_lists[s], whole_characters)
            for s in slices
        ]
    )


def _remove_spans(
    texts: TextBatch, span_lists: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    span_fields = (column.to_numpy(False) for column in span_lists.flatten().flatten())
    rows = np.repeat(np.arange(len(span_lists)), np.diff(list_offsets(span_lists)))
    # Texts do not overlap, so starts and ends stay aligned with their rows when sorted separately.
    starts, ends = map(np.sort, byte_ranges(texts, rows, *span_fields))
    if whole_characters:
        is_mid_char = np.append(is_continuation_byte(texts.data), False)
        is_mid_char[texts.offsets] = False
        for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
            starts = starts - is_mid_char[starts]
            ends = ends + is_mid_char[ends]

    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (ends[:-1] < starts[1:]) | (rows[:-1] != rows[1:])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    cut_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    is_removed = np.repeat(np.arange(len(cut_points) - 1) % 2 == 1, np.diff(cut_points))
    span_offsets = np.searchsorted(rows, np.arange(len(span_lists) + 1))
    removed_offsets = sizes_to_offsets(ends - starts)
    merged_spans = pa.StructArray.from_arrays(
        [
            starts - texts.offsets[rows],
            ends - texts.offsets[rows],
            TextBatch(texts.data[is_removed], removed_offsets).to_arrow(),
        ],
        ["start", "end", "bytes"],
    )
    kept = TextBatch(
        texts.data[~is_removed], texts.offsets - removed_offsets[span_offsets]
    ).to_arrow()
    removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged_spans)
    return pa.StructArray.from_arrays([kept, removed], ["kept", "removed"])

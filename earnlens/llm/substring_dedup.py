"""Substring deduplication: find word sequences from earlier documents with a per-shard FM-index.

Spark shards the corpus by content (see `passages`), so each passage is queried only against the
one index that can contain its matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.fm_index import FMIndex
from earnlens.llm.frames import deduplicate_by_id
from earnlens.llm.passages import PassageSearch, PassageShard
from earnlens.llm.spans import Spans
from earnlens.llm.windows import SlidingWindows


def find_copied_words(
    documents: DataFrame,
    min_words: int = 13,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**22,
    crowd: int = 128,
) -> Spans:
    """Find spans of at least `min_words` words that also occur in a document with a smaller id.

    A span's `source_id` is the earlier document that contains it. Words are split on ASCII
    whitespace and compared without normalization. Repeats within one document are not reported.
    Null, empty and short texts produce no spans, and neither does empty input. Long texts are not
    truncated. Rows are deduplicated by id, rows with a null id are dropped, and other columns are
    ignored.

    `shard_bytes` and `crowd` control the amount of work per task (see `PassageSearch`) and do not
    affect which words are covered.
    """
    documents = deduplicate_by_id(documents, id_col)
    search_shard = partial(_find_copied_spans_in_shard, min_words=min_words)
    search = PassageSearch(
        SlidingWindows(min_words, "words"),
        search_shard,
        shard_bytes,
        crowd,
        ("source_id",),
    )
    copied_spans = search.spans(documents, id_col, text_col).filter(
        F.col("source_id") < F.col("id")
    )
    return Spans(copied_spans, documents, id_col, text_col)


def _find_copied_spans_in_shard(shard: PassageShard, min_words: int) -> pa.RecordBatch:
    symbols = shard.texts.data.astype(np.int64) + 1
    offsets = shard.texts.offsets
    first_doc, last_doc = (
        shard.passages[name].to_numpy() for name in ("first_doc", "last_doc")
    )
    doc_ids, owners = np.unique(first_doc, return_inverse=True)
    text_owners = owners[np.searchsorted(shard.starts, offsets[:-1])]
    index = FMIndex(
        text=np.insert(symbols, offsets[1:], 0),
        owners=np.repeat(text_owners.astype(np.int32), np.diff(offsets) + 1),
    )

    # Query each passage once for its first document, and once more for all later ones combined.
    rows = np.concatenate(
        [np.arange(len(owners)), np.flatnonzero(last_doc > first_doc)]
    )
    query_owners = owners[rows] + (np.arange(len(rows)) >= len(owners))
    matches = index.matches(
        symbols, shard.starts[rows], shard.ends[rows], query_owners, min_words
    )
    source_ids = doc_ids[matches.owners]
    return shard.spans(
        rows[matches.streams], matches.starts, matches.ends, source_id=source_ids
    )

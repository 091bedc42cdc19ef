"""Token alignment between two tokenizers, per document and across a corpus.

Alignments are needed to transfer embeddings, labels or teacher predictions to a new tokenizer.
A text's tokens are split into groups at the byte offsets where both tokenizers end a token. Within
a group, every token from one tokenizer is linked to every token from the other.

`count_links` aligns every document and computes the document frequency of each linked id pair
(see `key_counts`). `score_alignments` aligns them again and looks up those counts. Aligning twice
is cheaper than persisting the links, which are several times larger than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import run_offsets
from earnlens.llm.frames import checkpoint, deduplicate_by_id
from earnlens.llm.key_counts import (
    KEY_BYTES,
    PARTIAL_COUNTS_SCHEMA,
    CountLookup,
    KeyCounts,
    count_keys,
)
from earnlens.llm.token_groups import (
    ID_BITS,
    Aligner,
    Alignment,
    to_list_array,
    segment_sums,
)
from earnlens.operators.lookup import BROADCAST_BYTES, salted_join

_METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_SCORED_SCHEMA = (
    f"id long, {' long, '.join(_METRIC_COLUMNS)} long, groups string, "
    "unknown array<struct<key: long, times: long>>"
)


@dataclass(frozen=True)
class LinkCounts:
    """Document frequency of each token id pair that `aligner` linked in a corpus."""

    aligner: Aligner
    counts: KeyCounts

    def rows(self) -> DataFrame:
        """Return one row per pair, with token ids `a` and `b` and its `documents` count."""
        key = F.col("key")
        ids = F.shiftright(key, ID_BITS).cast("int"), (key % 2**ID_BITS).cast("int")
        return self.counts.rows().select(*ids, "count").toDF("a", "b", "documents")

    def best_partners(self) -> DataFrame:
        """Return the row with the most `documents` for each `a`, breaking ties by smallest `b`."""
        best_partner = F.min_by("b", F.struct(-F.col("documents"), "b")).alias("b")
        return (
            self.rows()
            .groupBy("a")
            .agg(best_partner, F.max("documents").alias("documents"))
        )


def count_links(
    documents: DataFrame,
    aligner: Aligner,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **size_options: int,
) -> LinkCounts:
    """Count the documents in which each pair of token ids is linked. Texts are never truncated.

    Duplicate texts count separately, and texts without tokens (see `score_alignments`) are ignored.
    Rows are deduplicated by id, null ids are dropped, and no other column is read. Empty input
    gives no pairs. `size_options` are passed to `count_keys` and do not affect the counts.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = [
                _count_documents_per_pair(aligned)
                for _, aligned in aligner.align(batch["text"])
            ]
            keys, inverse = np.unique(
                np.concatenate([k for k, _ in partials]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([n for _, n in partials])
            ).astype(np.int64)
            yield pa.record_batch({"keys": [keys], "counts": [counts]})

    partial_counts = _normalize_texts(documents, id_col, text_col).mapInArrow(
        count_pairs, PARTIAL_COUNTS_SCHEMA
    )
    return LinkCounts(aligner, count_keys(partial_counts, **size_options))


def score_alignments(
    documents: DataFrame,
    link_counts: LinkCounts,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_pairs: int = BROADCAST_BYTES // KEY_BYTES,
) -> DataFrame:
    """Align each document and score its links by their corpus frequency in `link_counts`.

    `groups` lists the token ids in order, as in `a1,a2|b1;a3|b2,b3`. `n_a`, `n_b`, `n_groups` and
    `n_links` count its tokens, groups and links. `count_sum` is the sum of the links' counts, and
    `n_best` is the number of links with the highest count for their first id, including ties. Pairs
    missing from `link_counts` contribute to neither.

    Each text is prefixed with a space and tokenized without truncation. A text has no tokens (zero
    metrics and empty `groups`) if it is null, empty or invalid UTF-8, or if either tokenizer's
    tokens do not reproduce it exactly. Rows are deduplicated by id, null ids are dropped, and no
    other column is read. Empty input gives no rows.

    The `broadcast_pairs` most frequent pairs are broadcast. Counts for the remaining pairs are
    looked up with a join, which gives the same result.
    """
    aligner = link_counts.aligner
    shard_count = link_counts.counts.shard_count
    # Safe to collect: there is at most one row per token id of the first tokenizer.
    best_partners = link_counts.best_partners().toArrow()
    max_counts = np.full(aligner.a_size, -1)
    max_counts[best_partners["a"].to_numpy()] = best_partners["documents"].to_numpy()
    top_counts = link_counts.counts.commonest(broadcast_pairs)
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(top_counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = CountLookup(broadcast_counts.value, shard_count)
        for batch in batches:
            for chunk, aligned in aligner.align(batch["text"]):
                notation = aligner.notation(aligned)
                yield from _score_batches(
                    batch["id"][chunk], aligned, notation, lookup, max_counts
                )

    scored = _normalize_texts(documents, id_col, text_col).mapInArrow(
        score, _SCORED_SCHEMA
    )
    if len(pc.list_flatten(top_counts["keys"])) < link_counts.counts.key_count:
        best_partners_df = documents.sparkSession.createDataFrame(best_partners)
        scored = _add_rare_link_scores(
            checkpoint(scored), link_counts.counts, best_partners_df
        )
    return scored.select(F.col("id").alias(id_col), *_METRIC_COLUMNS, "groups")


def _normalize_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.try_validate_utf8(F.nullif(F.col(text_col), F.lit("")))
    prefixed = F.coalesce(F.concat(F.lit(" "), text), F.lit("")).cast("binary")
    deduplicated = deduplicate_by_id(documents.select(id_col, text_col), id_col)
    return deduplicated.select(F.col(id_col).cast("long"), prefixed).toDF("id", "text")


def _count_documents_per_pair(aligned: Alignment) -> tuple[np.ndarray, np.ndarray]:
    links = aligned.links()
    per_word = to_list_array(links.pair, links.words)
    counts = np.zeros(len(links.pairs), np.int64)
    for chunk in aligned.parts():
        per_text = aligned.joined(per_word, chunk)
        text_indices = per_text.value_parent_indices().to_numpy()
        text_pair_keys = np.sort(
            text_indices << ID_BITS | per_text.flatten().to_numpy()
        )
        np.add.at(
            counts, text_pair_keys[run_offsets(text_pair_keys)[:-1]] % 2**ID_BITS, 1
        )
    return links.pairs, counts


def _score_batches(
    ids: pa.Array,
    aligned: Alignment,
    notation: pa.Array,
    lookup: CountLookup,
    max_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield metrics computed from the pairs in `lookup`, listing unmatched links in `unknown`."""
    pairs, pair_indices, occurrences, word_offsets = aligned.links()
    counts = lookup.counts(pairs)
    per_word = {
        "n_a": np.diff(aligned.a.groups[aligned.words]),
        "n_b": np.diff(aligned.b.groups[aligned.words]),
        "n_groups": np.diff(aligned.words),
        "n_links": segment_sums(occurrences, word_offsets),
        "n_best": segment_sums(
            occurrences * (counts == max_counts[pairs >> ID_BITS])[pair_indices],
            word_offsets,
        ),
        "count_sum": segment_sums(occurrences * counts[pair_indices], word_offsets),
    }
    unmatched = np.flatnonzero((counts == 0)[pair_indices])
    entries = pa.StructArray.from_arrays(
        [pairs[pair_indices[unmatched]], occurrences[unmatched]], ["key", "times"]
    )
    unknown = to_list_array(entries, unmatched.searchsorted(word_offsets))
    for chunk in aligned.parts():
        totals = {
            name: aligned.totals(values, chunk) for name, values in per_word.items()
        }
        groups = pc.ascii_rtrim(aligned.joined(notation, chunk).view(pa.string()), ";")
        detail_columns = {"groups": groups, "unknown": aligned.joined(unknown, chunk)}
        yield pa.record_batch({"id": ids[chunk]} | totals | detail_columns)


def _add_rare_link_scores(
    scored: DataFrame, counts: KeyCounts, best_partners: DataFrame
) -> DataFrame:
    rare_links = salted_join(
        scored.select("id", F.inline("unknown")), counts.rows(), ["key"], "inner"
    )
    with_max_counts = rare_links.join(
        F.broadcast(best_partners), F.shiftright("key", ID_BITS) == F.col("a")
    )
    rare_scores = with_max_counts.groupBy("id").agg(
        F.sum(F.when(F.col("count") == F.col("documents"), F.col("times"))).alias(
            "more_n_best"
        ),
        F.sum(F.col("times") * F.col("count")).alias("more_count_sum"),
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"more_{name}")
        for name in ("n_best", "count_sum")
    }
    return scored.join(rare_scores, "id", "left").withColumns(totals)

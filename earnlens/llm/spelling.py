"""Grouping of misspellings and spelling variants under their more frequent forms.

Similar words are found by reduced-alphabet neighbourhood generation (see `reduced_words`): each
word's full one-edit neighbourhood over the reduced alphabet is joined with the reduced vocabulary,
and each candidate is verified against the original letters.

The neighbourhoods are about 100 times larger than the vocabulary, so they are generated after the
shuffle. Each word is indexed twice, by length and prefix half and by length and suffix half. One
edit leaves one half intact, so all of a word's neighbours fall into six buckets. The word is
replicated to those buckets and expanded there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import (
    enumerate_segments,
    sizes_to_offsets,
    run_offsets,
    split_by_weight,
)
from earnlens.llm.batches import group_offsets
from earnlens.llm.frames import checkpoint
from earnlens.llm.reduced_words import ReducedWords
from earnlens.llm.tiles import TILE_KEYS, map_tiles
from earnlens.operators.lookup import salted_join

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_PLACES_AT_ONCE = 2**16
_CANDIDATES_AT_ONCE = 2**18
# An odd multiplier that salts the hashes to keep different tiles from colliding.
_TILE_STRIDE = np.uint64(0xD6E8FEB86659FD93)


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.when(F.lower(text) == text, text).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def count_words(
    documents: DataFrame,
    *,
    min_letters: int = 5,
    min_count: int = 3,
    letter: str = LATIN_LETTER,
    text_col: str = "text",
) -> DataFrame:
    """Return each `word` and its count `n`, filtered by `min_letters` and `min_count`.

    A word is a maximal run of the regex character class `letter`, with A-Z lowercased. Texts are
    not truncated, rows are not deduplicated, and other columns are ignored. Null and empty texts
    contribute no words. Empty input gives empty output.
    """
    tokens = F.regexp_extract_all(
        text_col, F.lit(f"{letter}{{{max(min_letters, 1)},}}"), 0
    )
    words = documents.select(F.explode(tokens).alias("run"))
    counts = words.groupBy(lowercase_ascii(F.col("run")).alias("word")).agg(
        F.count("*").alias("n")
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    *,
    min_ratio: float = 2,
    symbols: int = 6,
    part_rows: int = 2**16,
) -> DataFrame:
    """Compute `form`, `root`, `n_near` and `form_n` for a vocabulary of `word` and count `n`.

    `n_near` is the number of neighbours: words that differ by exactly one inserted, deleted or
    substituted code point. `form` is the most frequent neighbour, with ties broken by code-point
    order, provided its count `form_n` is at least `min_ratio` times `n`; otherwise both are null.
    `root` is the end of the chain of forms, or the word itself if it has no form.

    Words may be of any length and script. Counts of duplicate words are summed. Rows with a null or
    empty word, or a count that is null or below one, are dropped, and other columns are ignored.
    Empty input gives empty output. `symbols` is the size of the reduced alphabet, and `part_rows`
    limits how much of a skewed bucket one task processes. Neither affects the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in circles")
    normalized = vocabulary.select(
        F.make_valid_utf8("word").alias("word"), F.col("n").cast("long")
    )
    valid = normalized.filter((F.col("word") != "") & (F.col("n") > 0))
    words = checkpoint(valid.groupBy("word").agg(F.sum("n").alias("n")))

    neighbour_stats = (
        _find_similar_words(words, symbols, part_rows)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near"),
            F.max("near_n").alias("near_n"),
        )
    )
    is_variant = F.col("near_n") >= min_ratio * F.col("n")
    with_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(is_variant, F.col("near")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(is_variant, F.col("near_n")).alias("form_n"),
    )
    with_forms = checkpoint(with_forms)
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _find_similar_words(words: DataFrame, symbols: int, part_rows: int) -> DataFrame:
    """Return all (`word`, `near`) pairs at edit distance 1, with the neighbour's count `near_n`."""
    word, target_len = F.col("node"), F.col("sought")
    prefix_len = F.shiftright(target_len, 1)
    blocking_key = F.when(F.col("by_head"), F.left(word, prefix_len))
    blocking_key = blocking_key.otherwise(F.right(word, target_len - prefix_len))
    bucketed = (
        words.withColumnRenamed("word", "node")
        .withColumn(
            "sought", F.explode(F.sequence(F.length(word) - 1, F.length(word) + 1))
        )
        .withColumn("by_head", F.explode(F.lit([True, False])))
        .withColumn("bucket", F.xxhash64(target_len, "by_head", blocking_key))
    )
    match_fn = partial(_match_similar_words, symbols=symbols)
    return map_tiles(
        bucketed, match_fn, "word string, near string, near_n long", part_rows
    )


def _match_similar_words(visits: pa.RecordBatch, symbols: int) -> pa.RecordBatch:
    words = ReducedWords(visits["node"], symbols)
    prefix_lens = visits["sought"].to_numpy() // 2
    by_prefix = visits["by_head"].to_numpy(False)
    pairs = [np.empty((2, 0), np.int64)]
    for probe_rows, build_rows in _candidate_pairs(visits, words):
        edit_pos = words.place_of_edit(probe_rows, build_rows)
        # Pairs that share both halves appear in two buckets; keep only the prefix bucket's match.
        is_match = (edit_pos >= 0) & (
            (edit_pos >= prefix_lens[probe_rows]) == by_prefix[probe_rows]
        )
        pairs.append(np.array([probe_rows[is_match], build_rows[is_match]]))
    probe_rows, build_rows = np.hstack(pairs)
    neighbours = (
        visits.select(["node", "n"]).take(build_rows).rename_columns(["near", "near_n"])
    )
    return neighbours.add_column(0, "word", visits["node"].take(probe_rows))


def _candidate_pairs(
    visits: pa.RecordBatch, words: ReducedWords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, build) row indices of words in the same tile that are reduced neighbours."""
    target_len, by_prefix, part, low_part, high_part = (
        visits[name].to_numpy(False)
        for name in ("sought", "by_head", "part", *TILE_KEYS[1:])
    )
    tile, _ = enumerate_segments(np.diff(group_offsets(visits, TILE_KEYS)))
    # In a two-part tile, each part probes the words of the other part.
    build_salt, probe_salt = (
        (2 * tile + (part == side)).astype(np.uint64) * _TILE_STRIDE
        for side in (low_part, high_part)
    )
    build_rows = np.flatnonzero(words.sizes == target_len)
    build_rows = build_rows[(words.codes + build_salt)[build_rows].argsort()]
    hashes = (words.codes + build_salt)[build_rows]
    hash_offsets = run_offsets(hashes)
    reduced_vocabulary = pa.array(hashes[hash_offsets[:-1]])

    # Only edits outside the half used as the blocking key can match in this bucket.
    start_positions = np.where(by_prefix, target_len // 2, 0)
    num_positions = (
        words.sizes
        + 1
        - np.where(by_prefix, target_len // 2, target_len - target_len // 2)
    )
    num_positions[~np.isin(tile, tile[build_rows])] = 0
    for row_slice in split_by_weight(sizes_to_offsets(num_positions), _PLACES_AT_ONCE):
        rows, step = enumerate_segments(num_positions[row_slice])
        rows += row_slice.start
        probes = words.neighbours(rows, start_positions[rows] + step) + probe_salt[rows]
        entries = (
            pc.index_in(probes.ravel(), reduced_vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(entries >= 0)
        # Deduplicate the matches, since different edits can produce the same neighbour.
        matches = np.sort(rows[hits % len(rows)] * len(hash_offsets) + entries[hits])
        probe_rows, entries = np.divmod(
            matches[run_offsets(matches)[:-1]], len(hash_offsets)
        )
        sizes = hash_offsets[entries + 1] - hash_offsets[entries]
        for chunk in split_by_weight(sizes_to_offsets(sizes), _CANDIDATES_AT_ONCE):
            match_idx, offset = enumerate_segments(sizes[chunk])
            yield probe_rows[chunk][match_idx], build_rows[
                hash_offsets[entries[chunk]][match_idx] + offset
            ]


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` that has a form, using pointer jumping.

    Each iteration doubles the distance covered. Counts strictly increase along a chain of forms, so
    the loop terminates. The join is salted because many words can point to the same form.
    """
    links = with_forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop = salted_join(links, links.toDF("root", "beyond"), ["root"], "left")
        next_hop = checkpoint(next_hop)
        if next_hop.filter(F.isnotnull("beyond")).isEmpty():
            return links
        links = next_hop.select("word", F.coalesce("beyond", "root").alias("root"))

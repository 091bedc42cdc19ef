"""Estimate toxic versus clean log-odds for words and stems, using Dirichlet priors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import enumerate_segments, run_offsets
from earnlens.llm.batches import text_slices
from earnlens.llm.frames import checkpoint
from earnlens.llm.toxicity import LOG_ODDS, STEM_LENGTHS, STEM_MARKER, Lexicon, Tokens
from earnlens.operators.lookup import Lookup

CLEAN, TOXIC = 0, 1
NUM_FOLDS = 5
# Lexicon columns: the log-odds with each fold held out, then the log-odds from all folds.
LOG_ODDS_COLUMNS = [*(f"without_{fold}" for fold in range(NUM_FOLDS)), LOG_ODDS]
# A term must be eight times more likely in toxic text. Weaker terms reflect topic or language.
MIN_LOG_ODDS = math.log(8)

# Expected number of terms in the whole vocabulary that pass the significance test by chance.
_MAX_FALSE_POSITIVE_TERMS = 0.1
# Sentinel term that holds the total word count.
_ALL_WORDS_KEY = ""
# Word counts are pre-aggregated over this many bytes of text before the shuffle.
_COMBINE_SLICE_BYTES = 2**23


def learn_lexicon(examples: DataFrame, prior_count: float) -> Lexicon:
    """Learn the significant terms from examples with `text`, `label`, `fold` and `weight` columns.

    Each distinct word counts once per example, toward the word, its stems and the total, so
    repetition in a single document cannot make a word toxic. Each class has a Dirichlet prior over
    terms. A term's `prior_count` is split between the classes in proportion to their sizes, which
    shrinks log-odds toward zero. For a word with a toxic stem, it is split in proportion to that
    stem's counts instead.
    """
    terms = checkpoint(_term_counts(examples))
    all_word_counts = F.max(F.when(F.col("term") == _ALL_WORDS_KEY, F.col("counts")))
    vocab_size, cell_totals = terms.agg(F.count("*"), all_word_counts).first()
    fold_totals = np.reshape(cell_totals or [0.0] * 2 * NUM_FOLDS, (NUM_FOLDS, 2))
    totals = fold_totals.sum(axis=0) - np.vstack([fold_totals, [0, 0]]) + 1
    shares = (totals[:, TOXIC] / totals.sum(axis=1)).tolist()

    # From here on, there is one row per term and version (each held-out fold, plus the full data).
    clean = F.col("clean")
    toxic = F.col("toxic")
    share = F.col("share")
    versions = terms.select(
        "term",
        F.inline(F.array(*map(_counts_excluding_fold, range(NUM_FOLDS + 1), shares))),
    )
    is_significant = _log_likelihood_ratio() > math.log(
        max(vocab_size, 1) / _MAX_FALSE_POSITIVE_TERMS
    )

    def posterior(prior: Column) -> Column:
        return (toxic + prior_count * prior) / (clean + toxic + prior_count)

    def log_odds(toxic_rate: Column) -> Column:
        return F.log(toxic_rate / (1 - toxic_rate) * (1 - share) / share)

    is_stem = F.col("term").endswith(STEM_MARKER)
    term_score = log_odds(posterior(share))
    toxic_stems = versions.filter(
        is_stem & is_significant & (term_score > MIN_LOG_ODDS)
    )
    toxic_stems = toxic_stems.select("version", "term", term_score, posterior(share))
    stem_lookup = Lookup(toxic_stems.toDF("version", "stem", "score", "split"))
    words = versions.filter(~is_stem & (clean + toxic > 0)).withColumn(
        "prior", F.lit(None)
    )
    for stem in _stems("term"):
        joined = stem_lookup.join(
            words.withColumn("stem", stem), ["version", "stem"], "left"
        )
        words = joined.withColumn("prior", F.coalesce("prior", "split")).select(
            words.columns
        )

    # Keep non-toxic words that have a toxic stem, with a score of zero to override the stem.
    inherited_score = log_odds(posterior(F.col("prior")))
    score = (
        F.when(inherited_score > MIN_LOG_ODDS, inherited_score)
        .when(
            is_significant & ((term_score > MIN_LOG_ODDS) | (term_score < 0)),
            term_score,
        )
        .when(inherited_score.isNotNull(), 0.0)
    )
    scored = words.select("version", "term", score.alias("score")).filter(
        F.isnotnull("score")
    )
    by_term = scored.union(stem_lookup.table.drop("split")).groupBy("term")
    return Lexicon(by_term.pivot("version", LOG_ODDS_COLUMNS).max("score"))


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return the weighted `counts` of each word and stem per cell, i.e. per (fold, label) pair."""
    partial_counts = examples.mapInArrow(
        _count_words, "word string, cell int, count double"
    )
    sums = (
        F.sum(F.when(F.col("cell") == cell, F.col("count")))
        for cell in range(2 * NUM_FOLDS)
    )
    counts = F.array(*map(F.zeroifnull, sums)).alias("counts")
    # Shuffle first: tasks have already pre-aggregated, and rows are narrower before the pivot.
    words = partial_counts.repartition("word").groupBy("word").agg(counts)
    terms = words.withColumn(
        "term", F.explode(F.array_compact(F.array("word", *_stems("word"))))
    )
    sums = (F.sum(F.col("counts")[cell]) for cell in range(2 * NUM_FOLDS))
    return terms.groupBy("term").agg(F.array(*sums).alias("counts"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _COMBINE_SLICE_BYTES):
            counts = pa.concat_tables(_count_words_by_slice(batch[chunk]))
            by_word = counts.group_by(["word", "cell"], use_threads=False)
            summed = by_word.aggregate([("count", "sum")])
            yield from summed.rename_columns({"count_sum": "count"}).to_batches()


def _count_words_by_slice(examples: pa.RecordBatch) -> Iterator[pa.Table]:
    for chunk, tokens in Tokens.in_slices(examples["text"]):
        fold, label, weight = (
            examples[name][chunk].to_numpy() for name in ("fold", "label", "weight")
        )
        cell = 2 * fold + label
        words = tokens.words.dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64)[tokens.codes]
        word_row_keys = np.sort(
            codes * len(cell) + enumerate_segments(tokens.counts)[0]
        )
        codes, rows = np.divmod(
            word_row_keys[run_offsets(word_row_keys)[:-1]], len(cell)
        )
        distinct_counts = np.bincount(rows, minlength=len(cell))
        yield pa.table(
            {
                "word": [_ALL_WORDS_KEY] * len(cell),
                "cell": cell,
                "count": weight * distinct_counts,
            }
        )

        keys, key_indices = np.unique(
            codes * 2 * NUM_FOLDS + cell[rows], return_inverse=True
        )
        codes, cells = np.divmod(keys, 2 * NUM_FOLDS)
        sums = np.bincount(key_indices, weight[rows]).astype(float)
        columns = [words.dictionary.take(codes), cells.astype(cell.dtype), sums]
        yield pa.table(columns, ["word", "cell", "count"])


def _stems(word_col: str) -> list[Column]:
    """Return stems as in `expand_terms`: longest first, and null where the word is too short."""
    return [
        F.when(
            F.length(word_col) > length,
            F.concat(F.substring(word_col, 1, length), F.lit(STEM_MARKER)),
        )
        for length in STEM_LENGTHS
    ]


def _counts_excluding_fold(left_out: int, share: float) -> Column:
    """Build a struct of a term's out-of-fold class counts and the toxic `share` of all words."""
    folds = [fold for fold in range(NUM_FOLDS) if fold != left_out]
    clean, toxic = (
        sum(F.col("counts")[2 * f + label] for f in folds) for label in (CLEAN, TOXIC)
    )
    fields = {
        "version": LOG_ODDS_COLUMNS[left_out],
        "clean": clean,
        "toxic": toxic,
        "share": share,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against the base `share`."""
    clean = F.col("clean")
    toxic = F.col("toxic")
    share = F.col("share")
    return sum(
        F.zeroifnull(count * F.log(F.try_divide(count, (clean + toxic) * expected)))
        for count, expected in ((clean, 1 - share), (toxic, share))
    )

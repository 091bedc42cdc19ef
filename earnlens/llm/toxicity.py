"""Toxic passage detection and document scoring. See `toxicity_fit` for model training.

Each token is scored by its log-odds of appearing in a toxic passage rather than in clean text,
which is negative for ordinary tokens. A linear scan finds all maximal-scoring segments, so a short
insult is not diluted by long, clean surrounding text. An extreme value distribution gives each
segment's surprisal in a clean text of that length, and these sum to the document's evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import sizes_to_offsets
from earnlens.llm.batches import TextBatch, WordBatch, release_memory, text_slices
from earnlens.llm.characters import CharacterClassifier, is_continuation_byte
from earnlens.llm.frames import (
    checkpoint,
    quoted_columns,
    unique_column_name,
    valid_utf8_bytes,
)
from earnlens.llm.segments import ExtremeValueDistribution, Segment, maximal_segments
from earnlens.operators.lookup import Lookup

# Word prefixes serve as stems, so scores generalize across inflected forms.
STEM_LENGTHS = (6, 5, 4)
STEM_MARKER = "-"
LOG_ODDS = "log_odds"

# A token is a run of word characters, or a single kana or ideograph (these scripts use no spaces).
_GAP, _RUN, _SINGLE = range(1, 4)
_CJK_PATTERN = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
_TOKENISE_SLICE_BYTES = 2**21
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


class Tokens(NamedTuple):
    """Tokenized `texts`. `codes` index the lowercase `words`, and `places` holds the positions."""

    words: pa.Array
    codes: np.ndarray
    texts: TextBatch
    places: WordBatch

    @classmethod
    def in_slices(cls, texts: pa.Array) -> Iterator[tuple[slice, Tokens]]:
        """Tokenize valid UTF-8 texts in chunks."""
        classifier = CharacterClassifier(_classify_char)
        for chunk in text_slices(texts, _TOKENISE_SLICE_BYTES):
            batch = TextBatch.of(texts[chunk])
            char_classes = classifier.of_bytes(batch.data)
            is_word_char = char_classes == _RUN
            continues_token = is_word_char[:-1] & is_word_char[
                1:
            ] | is_continuation_byte(batch.data[1:])
            word_batch = WordBatch.marked(batch, char_classes != _GAP, continues_token)
            words = pc.utf8_lower(word_batch.values.dictionary.cast(pa.string()))
            yield chunk, cls(
                words, word_batch.values.indices.to_numpy(), batch, word_batch
            )
        release_memory()

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.places.offsets)

    def of_text(self, row: int) -> np.ndarray:
        return self.codes[self.places.offsets[row] : self.places.offsets[row + 1]]

    def character_ranges(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each token in the text at `row`."""
        start, end = self.texts.offsets[row : row + 2]
        char_offsets = sizes_to_offsets(
            ~is_continuation_byte(self.texts.data[start:end])
        )
        token_slice = slice(*self.places.offsets[row : row + 2])
        return (
            char_offsets[self.places.starts[token_slice] - start],
            char_offsets[self.places.ends[token_slice] - start],
        )


def expand_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems of each length (null unless shorter than the word)."""
    terms = [words]
    word_lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
        )
        terms.append(pc.if_else(pc.greater(word_lengths, length), stems, None))
    return terms


def word_log_odds(
    terms: Sequence[pa.Array], entries: pa.Table, column: str
) -> np.ndarray:
    """Look up each word's log-odds, falling back to its longest known stem and then to zero.

    `terms` is the output of `expand_terms`.
    """
    known = entries.select(["term", column]).drop_null()
    indices = pc.coalesce(
        *(pc.index_in(candidates, known["term"]) for candidates in terms), len(known)
    )
    return np.append(known[column].to_numpy(), 0.0).take(indices)


class Lexicon:
    """A lookup table, of any size, of the terms that distinguish toxic from clean text.

    `terms.table` has a `term` column and one or more nullable log-odds columns. If it is too large
    to broadcast, each text is joined with the entries for its own terms instead.
    """

    def __init__(self, table: DataFrame):
        self.terms = Lookup(table)
        sc = table.sparkSession.sparkContext
        self._whole = (
            sc.broadcast(self.terms.table.toArrow()) if self.terms.is_small else None
        )

    def beside(self, df: DataFrame, output_col: str, text: Column) -> DataFrame:
        """Add `output_col`, from which `reader` gets the lexicon entries for each row's `text`."""
        if self._whole:
            return df.withColumn(output_col, F.lit(False))

        @F.arrow_udf("array<string>")
        def extract_terms(texts: pa.Array) -> pa.Array:
            term_lists = []
            for _, tokens in Tokens.in_slices(texts):
                for row in range(len(tokens.counts)):
                    terms = expand_terms(
                        tokens.words.take(tokens.of_text(row)).unique()
                    )
                    term_lists.append(
                        pa.concat_arrays(terms).drop_null().unique().to_pylist()
                    )
            return pa.array(term_lists, pa.list_(pa.string()))

        row_id_col = unique_column_name(df, "serial")
        indexed = checkpoint(df.select(F.struct("*"), F.monotonically_increasing_id()))
        indexed = indexed.toDF("row", row_id_col).select("row.*", row_id_col)
        row_terms = indexed.select(
            row_id_col, F.explode(extract_terms(text)).alias("term")
        )
        entries = F.collect_list(F.struct(self.terms.table.columns)).alias(output_col)
        entries_by_row = (
            self.terms.join(row_terms, "term").groupBy(row_id_col).agg(entries)
        )
        return indexed.join(entries_by_row, row_id_col, "left").select(
            *quoted_columns(df), output_col
        )

    def reader(self) -> Callable[[pa.Array], pa.Table]:
        """Return an executor-side function that maps a batch of the `beside` column to entries."""
        if broadcast_table := self._whole:
            return lambda _: broadcast_table.value
        return lambda entry_lists: pa.Table.from_struct_array(entry_lists.flatten())


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a document's log-odds are the dot product of `calibration` and `predictors`.

    `drift` is a negative penalty added to the log-odds of every non-toxic token.
    """

    lexicon: Lexicon
    drift: float
    law: ExtremeValueDistribution
    calibration: tuple[float, ...]


def predictors(
    law: ExtremeValueDistribution, scores: Sequence[float], tokens: int
) -> tuple[float, ...]:
    """Return the intercept, the segments' evidence, and log1p of their score per 100 tokens."""
    return (
        1.0,
        law.evidence(scores, tokens),
        math.log1p(100 * sum(scores) / max(tokens, 1)),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    max_p_value: float = 0.05,
    text_col: str = "text",
) -> DataFrame:
    """Add a `toxicity` probability and the significant `toxic_passages`, keeping all rows.

    Each passage has a character range, `log_odds`, and a `p_value`: the probability that a clean
    text of the same length contains a passage scoring at least as high. Only the text column is
    read. Null and empty texts get no passages and the low baseline score of any text without
    evidence. Long texts are not truncated. Duplicate rows get the same score, and empty input
    gives empty output.
    """
    result_col = unique_column_name(documents, "verdict")
    scored = _with_toxicity_result(documents, result_col, model, max_p_value, text_col)
    new_columns = {
        "toxicity": F.col(result_col).score,
        "toxic_passages": F.col(result_col).passages,
    }
    return scored.withColumns(new_columns).drop(result_col)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below `threshold`, with all columns unchanged."""
    result_col = unique_column_name(documents, "verdict")
    scored = _with_toxicity_result(documents, result_col, model, -math.inf, text_col)
    return scored.filter(F.col(result_col).score < threshold).drop(result_col)


def _with_toxicity_result(
    documents: DataFrame,
    result_col: str,
    model: ToxicityModel,
    max_p_value: float,
    text_col: str,
) -> DataFrame:
    read_entries = model.lexicon.reader()
    drift = model.drift
    law = model.law
    calibration = model.calibration

    def predict_probability(segments: Sequence[Segment], num_tokens: int) -> float:
        features = predictors(law, [segment.score for segment in segments], num_tokens)
        return (1 + math.tanh(np.dot(calibration, features) / 2)) / 2

    @F.arrow_udf(f"score double, passages {_PASSAGES_SCHEMA}")
    def score_texts(texts: pa.Array, entries: pa.Array) -> pa.Array:
        results = []
        for chunk, tokens in Tokens.in_slices(texts):
            log_odds = word_log_odds(
                expand_terms(tokens.words), read_entries(entries[chunk]), LOG_ODDS
            )
            word_scores = log_odds + drift * (log_odds <= 0)
            for row, num_tokens in enumerate(tokens.counts.tolist()):
                segments = maximal_segments(word_scores[tokens.of_text(row)])
                p_values = {s: law.p_value(s.score, num_tokens) for s in segments}
                significant = {s: p for s, p in p_values.items() if p <= max_p_value}
                passages = (
                    _format_passages(significant, *tokens.character_ranges(row))
                    if significant
                    else []
                )
                results.append(
                    {
                        "score": predict_probability(segments, num_tokens),
                        "passages": passages,
                    }
                )
        return pa.array(results)

    text = valid_utf8_bytes(text_col)
    entries_col = unique_column_name(documents, "entries")
    with_entries = model.lexicon.beside(documents, entries_col, text)
    return with_entries.withColumn(result_col, score_texts(text, entries_col)).drop(
        entries_col
    )


def _format_passages(
    p_values: Mapping[Segment, float], starts: np.ndarray, ends: np.ndarray
) -> list[dict]:
    return [
        {
            "start": starts[start],
            "end": ends[end - 1],
            "log_odds": score,
            "p_value": p_value,
        }
        for (start, end, score), p_value in p_values.items()
    ]


def _classify_char(character: str) -> int:
    if _CJK_PATTERN.match(character):
        return _SINGLE
    return _RUN if character.isalnum() or character == "_" else _GAP

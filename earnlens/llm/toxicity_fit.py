"""Train a `ToxicityModel` from document-level labels.

Spark counts the terms in toxic and clean examples and keeps those significantly associated with
either class. Each example is then scanned with an out-of-fold lexicon. The drift is fitted to the
spacing of toxic words in the toxic examples, the extreme value distribution to the segments of the
clean examples, and the probability calibration to the evidence of all examples.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.frames import checkpoint, valid_utf8_bytes
from earnlens.llm.segments import ExtremeValueDistribution, maximal_segments
from earnlens.llm.toxicity import (
    Tokens,
    ToxicityModel,
    predictors,
    expand_terms,
    word_log_odds,
)
from earnlens.llm.toxicity_lexicon import (
    CLEAN,
    NUM_FOLDS,
    MIN_LOG_ODDS,
    TOXIC,
    LOG_ODDS_COLUMNS,
    learn_lexicon,
)
from earnlens.operators.lookup import Lookup

log = logging.getLogger(__name__)

# The prior assumes a text is clean unless there is evidence of toxicity.
_PRIOR_CALIBRATION = np.array([-3.0, 1.5, 0.5])
_PRIOR_PRECISION = 0.5
_PREDICTOR_STEP = 0.05
_NEWTON_STEPS = 200
# Default distance between the toxic words of a passage, used if no toxic example contains two.
_PRIOR_DISTANCE = 10.0
_TOXIC_HITS_SCHEMA = (
    "distances array<long>, between array<double>, log_odds array<double>"
)
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_TOXIC_HITS_ARROW_TYPE = pa.struct(
    {
        "distances": pa.list_(pa.int64()),
        "between": _DOUBLE_LIST_TYPE,
        "log_odds": _DOUBLE_LIST_TYPE,
    }
)
# Odd multipliers, one per hash function in the MinHash signature used to detect near-duplicates.
_MINHASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**63, size=(5, 1), dtype=np.uint64) * 2 + 1
)
_SHINGLE_WORDS = 5


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    prior_count: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents that `labels` marks as 1 (toxic) or 0 (clean).

    At most `max_examples` labels are sampled by id hash. They are broadcast to avoid shuffling the
    text. This is the only size limit: examples of any length are read in full. `prior_count` is
    passed to `learn_lexicon`.

    Null and other label values are ignored, and an id with both labels counts as toxic. Duplicates
    and near-duplicates share the weight of a single example. If either class has no examples, a
    warning is logged and the model gives every text the same score.
    """
    texts = documents.select(id_col, valid_utf8_bytes(text_col)).toDF("id", "text")
    id_labels = labels.select(id_col, F.col(label_col).cast("int")).toDF("id", "label")
    examples = _with_duplicate_weights(
        texts.join(F.broadcast(_sample_with_folds(id_labels, max_examples)), "id")
    )
    lexicon = learn_lexicon(examples, prior_count)
    if lexicon.terms.is_empty:
        log.warning(
            "no term sets the toxic examples apart; every text will get the same score"
        )

    find_hits = partial(_find_toxic_hits, entries_in=lexicon.reader())
    schema = (
        f"label int, weight double, tokens long, marks struct<{_TOXIC_HITS_SCHEMA}>"
    )
    hits_df = checkpoint(
        lexicon.beside(examples, "entries", F.col("text")).mapInArrow(find_hits, schema)
    )
    drift = _fit_drift(hits_df.filter(F.col("label") == TOXIC))
    scored_df = checkpoint(_with_segment_scores(hits_df, drift))
    distribution = _fit_extreme_value_distribution(
        scored_df.filter(F.col("label") == CLEAN)
    )
    return ToxicityModel(
        lexicon, drift, distribution, _calibrate(scored_df, distribution)
    )


def _sample_with_folds(labels: DataFrame, size: int) -> DataFrame:
    valid_labels = labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(CLEAN, TOXIC)
    )
    sampled = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    sampled = sampled.orderBy(F.xxhash64("id"), "id").limit(size)
    fold = F.crc32(F.col("id").cast("string")) % NUM_FOLDS
    return checkpoint(sampled.withColumn("fold", fold.cast("int")))


def _with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add `weight`, the reciprocal of the size of each example's near-duplicate group.

    Without it, every rare word in a heavily duplicated toxic text would be learned as toxic. The
    group size is the median, over the example's MinHash values, of how many examples share each.
    """

    @F.arrow_udf("array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_signature(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    minhashes = checkpoint(
        examples.select("id", F.explode(compute_signatures("text")).alias("least"))
    )
    shared_hashes = Lookup(minhashes.groupBy("least").count().filter("count > 1"))
    hash_counts = shared_hashes.join(minhashes, "least", "left")
    group_sizes = hash_counts.groupBy("id").agg(
        F.median(F.coalesce("count", F.lit(1))).alias("copies")
    )
    # Safe to broadcast: there is at most one row per example.
    duplicates = F.broadcast(checkpoint(group_sizes.filter("copies > 1")))
    weight = (1 / F.coalesce("copies", F.lit(1.0))).alias("weight")
    return examples.join(duplicates, "id", "left").select(
        "text", "label", "fold", weight
    )


def _minhash_signature(text: bytes) -> np.ndarray:
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split() or [b""]), np.uint64)
    shingles = np.convolve(
        word_hashes,
        _MINHASH_MULTIPLIERS[0] ** np.arange(_SHINGLE_WORDS, dtype=np.uint64),
        "valid",
    )
    return (shingles * _MINHASH_MULTIPLIERS).min(axis=1).view(np.int64)


def _find_toxic_hits(
    batches: Iterator[pa.RecordBatch], entries_in: Callable[[pa.Array], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Find the toxic tokens in each example using its out-of-fold lexicon."""
    for batch in batches:
        for chunk, tokens in Tokens.in_slices(batch["text"]):
            terms, entries = expand_terms(tokens.words), entries_in(
                batch["entries"][chunk]
            )
            log_odds = [
                word_log_odds(terms, entries, column)
                for column in LOG_ODDS_COLUMNS[:NUM_FOLDS]
            ]
            folds = enumerate(batch["fold"][chunk].to_pylist())
            hits = [
                _extract_toxic_hits(log_odds[fold][tokens.of_text(row)])
                for row, fold in folds
            ]
            output = batch[chunk].select(["label", "weight"])
            output = output.append_column("tokens", pa.array(tokens.counts))
            yield output.append_column("marks", pa.array(hits, _TOXIC_HITS_ARROW_TYPE))


def _extract_toxic_hits(log_odds: np.ndarray) -> dict[str, np.ndarray]:
    """Return each toxic token's distance from the last, the log-odds sum between, and its own."""
    positions = np.flatnonzero(log_odds > 0)
    return {
        "distances": np.diff(positions, prepend=-1),
        "between": np.diff(np.cumsum(np.minimum(log_odds, 0))[positions], prepend=0),
        "log_odds": log_odds[positions],
    }


def _fit_drift(toxic_df: DataFrame) -> float:
    """Estimate the log-probability that a token in a toxic passage is not itself toxic.

    Distances between toxic tokens are modeled as geometric. The estimate uses their median, which
    unlike the mean is not inflated by the clean text between passages.
    """
    inner_distances = F.slice("marks.distances", 2, F.size("marks.distances"))
    distances = toxic_df.select(F.explode(inner_distances).alias("distance"), "weight")
    median = F.percentile("distance", 0.5, F.ceil(F.col("weight") * 2**20))
    return -math.log(2) / (distances.agg(median).first()[0] or _PRIOR_DISTANCE)


def _with_segment_scores(hits_df: DataFrame, drift: float) -> DataFrame:
    @F.arrow_udf("array<double>")
    def score_segments(examples: pa.Array) -> pa.Array:
        score_lists = []
        for hits in examples.to_pylist():
            gap_scores = np.add(
                hits["between"], drift * np.subtract(hits["distances"], 1)
            )
            interleaved = np.column_stack([gap_scores, hits["log_odds"]]).ravel()
            score_lists.append(
                [segment.score for segment in maximal_segments(interleaved)]
            )
        return pa.array(score_lists, pa.list_(pa.float64()))

    return hits_df.withColumn("scores", score_segments("marks")).drop("marks")


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit to the excess of clean segment scores over the minimum score, which is exponential.

    One pseudo-segment is added for smoothing. Its decay is 1, as theory predicts for true log-odds.
    """
    excess = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    metrics = (F.col("tokens"), F.size("scores"), excess)
    sums = clean_df.agg(
        *(F.zeroifnull(F.sum(F.col("weight") * metric)) + 1 for metric in metrics)
    )
    num_tokens, num_segments, excess = sums.first()
    decay = num_segments / excess
    return ExtremeValueDistribution(
        decay, math.log(num_segments / num_tokens) + decay * MIN_LOG_ODDS
    )


def _calibrate(
    scored_df: DataFrame, distribution: ExtremeValueDistribution
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior on the binned log-scale predictors."""

    @F.arrow_udf("array<double>")
    def bin_features(scores: pa.Array, token_counts: pa.Array) -> pa.Array:
        values = np.array(
            list(
                map(
                    partial(predictors, distribution),
                    scores.to_pylist(),
                    token_counts.to_pylist(),
                )
            )
        )
        return pa.array(list(np.rint(values / _PREDICTOR_STEP) * _PREDICTOR_STEP))

    bins = (
        scored_df.groupBy(bin_features("scores", "tokens"), "label")
        .sum("weight")
        .collect()
    )
    features = np.array([row[0] for row in bins]).reshape(-1, len(_PRIOR_CALIBRATION))
    labels, weights = (
        np.array([row[column] for row in bins], float) for column in (1, 2)
    )

    coefficients = _PRIOR_CALIBRATION
    prior_precision = _PRIOR_PRECISION * np.eye(len(_PRIOR_CALIBRATION))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        prior_gradient = prior_precision @ (coefficients - _PRIOR_CALIBRATION)
        hessian = (
            features.T * weights * probs * (1 - probs) @ features + prior_precision
        )
        step = np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - prior_gradient
        )
        if (step_size := np.abs(step).max()) < 1e-9:
            return tuple(coefficients.tolist())
        coefficients = coefficients + step / max(step_size, 1)
    raise ArithmeticError("the calibration of toxicity scores did not converge")

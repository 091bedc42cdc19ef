"""Naive reference implementation of the toxicity model. Assumes no duplicate training examples."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise
from statistics import median

import numpy as np

STRONG_SCORE_THRESHOLD = math.log(8)


def find_max_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment (the shortest on a tie), then recurse on both sides of it."""
    ranges = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        ranges, key=lambda r: (sum(scores[r[0] : r[1]]), r[0] - r[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *find_max_scoring_segments(scores[:a], offset),
        best,
        *find_max_scoring_segments(scores[b:], offset + b),
    ]


def terms(word):
    return [word, *(f"{word[:size]}-" for size in (6, 5, 4) if len(word) > size)]


def lexicon(examples):
    occurrences = [(word, label) for words, label in examples for word in set(words)]
    counts = Counter(
        (term, label) for word, label in occurrences for term in terms(word)
    )
    base_rate = (sum(label for _, label in occurrences) + 1) / (len(occurrences) + 2)

    def smoothed_rate(term, prior=base_rate):
        return (counts[term, 1] + 2 * prior) / (counts[term, 0] + counts[term, 1] + 2)

    def log_odds_ratio(probability):
        return math.log(probability / (1 - probability)) - math.log(
            base_rate / (1 - base_rate)
        )

    def log_likelihood_ratio(term):
        classes = [(counts[term, 0], 1 - base_rate), (counts[term, 1], base_rate)]
        return sum(
            n * math.log(n / (classes[0][0] + classes[1][0]) / class_prior)
            for n, class_prior in classes
            if n
        )

    def score_word(word, llr_threshold):
        stems = [
            s
            for s in terms(word)[1:]
            if log_likelihood_ratio(s) > llr_threshold
            and log_odds_ratio(smoothed_rate(s)) > STRONG_SCORE_THRESHOLD
        ]
        if (
            stems
            and (
                backoff_score := log_odds_ratio(
                    smoothed_rate(word, smoothed_rate(stems[0]))
                )
            )
            > STRONG_SCORE_THRESHOLD
        ):
            return backoff_score
        word_score = log_odds_ratio(smoothed_rate(word))
        return (
            word_score
            if log_likelihood_ratio(word) > llr_threshold
            and not 0 <= word_score <= STRONG_SCORE_THRESHOLD
            else 0.0
        )

    return score_word


def fit(examples):
    """Fit the model on a mapping of ID to (words, label) and return a scorer for lists of words."""
    vocabulary = {
        term for words, _ in examples.values() for word in words for term in terms(word)
    }
    llr_threshold = math.log(10 * (len(vocabulary) + 1))
    fold_by_id = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 for doc_id in examples}
    lexicons = [
        lexicon(
            [examples[doc_id] for doc_id in examples if fold_by_id[doc_id] != held_out]
        )
        for held_out in range(6)
    ]
    out_of_fold_scores = [
        ([lexicons[fold_by_id[doc_id]](word, llr_threshold) for word in words], label)
        for doc_id, (words, label) in examples.items()
    ]

    hit_positions = [
        [i for i, value in enumerate(log_odds) if value > 0]
        for log_odds, label in out_of_fold_scores
        if label
    ]
    drift = -math.log(2) / median(
        b - a for positions in hit_positions for a, b in pairwise(positions)
    )

    def get_segment_scores(log_odds):
        return [
            total
            for *_, total in find_max_scoring_segments(
                [x if x > 0 else x + drift for x in log_odds]
            )
        ]

    negative_examples = [
        log_odds for log_odds, label in out_of_fold_scores if not label
    ]
    background_scores = [
        total
        for log_odds in negative_examples
        for total in get_segment_scores(log_odds)
    ]
    decay = (len(background_scores) + 1) / (
        sum(total - STRONG_SCORE_THRESHOLD for total in background_scores) + 1
    )
    background_rate = (len(background_scores) + 1) / (
        sum(map(len, negative_examples)) + 1
    )

    def extract_features(log_odds):
        totals = get_segment_scores(log_odds)
        e_values = (
            len(log_odds)
            * background_rate
            * math.exp(decay * (STRONG_SCORE_THRESHOLD - total))
            for total in totals
        )
        surprisal = -sum(math.log(-math.expm1(-e_value)) for e_value in e_values)
        return np.array(
            [1, math.log1p(surprisal), math.log1p(100 * sum(totals) / len(log_odds))]
        )

    features = (
        np.rint(
            np.array([extract_features(log_odds) for log_odds, _ in out_of_fold_scores])
            / 0.05
        )
        * 0.05
    )
    labels = np.array([label for _, label in out_of_fold_scores])
    weights = prior = np.array([-3.0, 1.5, 0.5])
    # Gradient ascent, preconditioned with an upper bound on the curvature so steps cannot overshoot.
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(3) / 2)
    for _ in range(20_000):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        weights = weights + preconditioner @ (
            features.T @ residuals - (weights - prior) / 2
        )

    def score(words):
        log_odds = [lexicons[5](word, llr_threshold) for word in words]
        return 1 / (1 + math.exp(-extract_features(log_odds) @ weights))

    return score

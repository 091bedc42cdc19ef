"""Maximal-scoring segments of a score sequence, and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Below this log expected count, P(count >= 1) is numerically equal to the expected count.
_RARE_LOG_THRESHOLD = -40.0


class Segment(NamedTuple):
    """The half-open range `[start, end)` and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the best ones on either side of it.

    Uses the single-pass algorithm of Ruzzo and Tompa (1999). A new candidate is merged with an
    earlier one whose cumulative score is lower at both start and end. Back pointers skip candidates
    that start higher, which keeps the running time linear. Ties go to the shorter segment, so no
    segment has a zero-sum prefix or suffix.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        total_before = prefix_sums.item(i)
        total_after = prefix_sums.item(i + 1)
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total_after:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, i + 1, total_before, total_after, lower))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    A random sequence of `n` elements is expected to have `n * exp(log_rate - decay * s)` segments
    scoring at least `s`. The maximum score then follows a Gumbel distribution (Karlin and
    Altschul, 1990).
    """

    decay: float
    log_rate: float

    def p_value(self, score: float, length: int) -> float:
        """Return the probability of a segment scoring at least `score` in `length` random elements."""
        return math.exp(-self._surprise(score, length))

    def evidence(self, scores: Iterable[float], length: int) -> float:
        """Combine a sequence's segments into one log-scale score, or zero if there are none.

        The p-values are multiplied, so the many weak segments of a long sequence contribute little.
        """
        return math.log1p(sum(self._surprise(score, length) for score in scores))

    def _surprise(self, score: float, length: int) -> float:
        log_expected = self.log_rate + math.log(length) - self.decay * score
        if log_expected < _RARE_LOG_THRESHOLD:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

"""Detect stored P/E ratios that are typos or feed errors rather than real moves.

A real move in the ratio comes with a price move, is often shared by the sector, and leaves the
implied earnings consistent with neighbouring rows and with published EPS. No labelled errors are
available, so rows are modelled as a mixture of a valid component and several error components.
Expectation-maximization (EM) estimates each component's weight and feature distribution.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.errors import ConvergenceError
from earnlens.functions.dates import month_number
from earnlens.models.regression import clamp
from earnlens.operators.lookup import Lookup
from earnlens.operators.valuations import latest_releases
from earnlens.session import materialize
from earnlens.sources.schemas import VALUATION_KEY

# Features: log distances, exponentially distributed within a component, and binary indicators.
_GAP_FEATURES = ("earnings_gap", "published_gap", "sector_gap")
_INDICATOR_FEATURES = ("unchanged", "unchanged_twice", "odd_sign")


class _MixtureComponent(NamedTuple):
    """A mixture component. EM fits its weight and mean gaps; indicator probabilities are fixed."""

    first_share: float
    times_sound_gaps: tuple[float, float, float]
    sign_chances: tuple[float, float, float]


_MIXTURE_COMPONENTS = {
    "sound": _MixtureComponent(0.99, (1, 1, 1), (0.005, 0.00001, 0.0001)),
    "spike": _MixtureComponent(0.004, (100, 100, 20), (0.005, 0.00001, 0.0001)),
    "frozen": _MixtureComponent(0.003, (5, 5, 1), (0.9, 0.8, 0.0001)),
    "zero_or_wrong_sign": _MixtureComponent(0.003, (1, 1, 1), (0.1, 0.1, 0.99)),
}
_INITIAL_VALID_GAPS = (0.01, 0.01, 0.05)

# Prior strength, as a pseudo-count of rows per component. It prevents a component that is absent
# from the data from drifting and absorbing valid rows.
_PRIOR_ROWS = 50

# EM converges when no weight or mean gap changes by more than this fraction in one iteration.
_TOLERANCE, _MAX_STEPS = 1e-6, 10_000

# Rows on each side of the rolling window, and the maximum age of published EPS in months.
_NEIGHBOURS, _FRESH_MONTHS = 3, 6


def suspect_ratio_scores(
    valuations: DataFrame, published: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return every stored ratio with its error probability and the supporting features.

    `log_odds` ranks rows whose `suspect_score` saturates near 1. `expected_pe` is the ratio implied
    by the neighbouring months' earnings, and `reason` is the most likely error type for rows with
    an error probability above 0.5.
    """
    ticker_features = materialize(_per_ticker_evidence(valuations, published, symbols))
    sector_means = ticker_features.groupBy("sector", "month").agg(
        F.avg(clamp(F.col("swing"), 0.5)).alias("shared")
    )
    features = Lookup(sector_means).join(ticker_features, ["sector", "month"])
    features = features.withColumn("sector_gap", F.col("swing") - F.col("shared"))

    error_log_odds = _learn_log_odds(features)
    max_log_odds = F.greatest(*error_log_odds)
    total_log_odds = max_log_odds + F.log(
        sum(F.exp(F.col(error_type) - max_log_odds) for error_type in error_log_odds)
    )
    reason = F.coalesce(
        *(
            F.when(F.col(error_type) == max_log_odds, error_type)
            for error_type in error_log_odds
        )
    )
    scored = features.withColumns(error_log_odds).withColumn("log_odds", total_log_odds)
    return scored.select(
        "ticker",
        "date",
        "pe_ratio",
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("suspect_score"),
        "log_odds",
        F.when(F.col("log_odds") > 0, reason).alias("reason"),
        "expected_pe",
        *_GAP_FEATURES,
    )


def _per_ticker_evidence(
    valuations: DataFrame, published: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute features for each ratio from its ticker's own history and earnings releases."""
    ratio = F.col("pe_ratio")
    date_window = Window.partitionBy("ticker").orderBy("date")
    releases = latest_releases(published).select(
        *VALUATION_KEY, F.struct("date", "eps_ttm").alias("release")
    )
    rows = (
        valuations.filter(ratio.isNotNull())
        .select(*VALUATION_KEY, month_number("date").alias("month"), "close", ratio)
        .unionByName(releases, allowMissingColumns=True)
        .withColumn("release", F.max("release").over(date_window))
        .filter(ratio.isNotNull())
    )
    is_fresh = F.col("month") - month_number("release.date") <= _FRESH_MONTHS
    eps = F.when(is_fresh, F.col("release.eps_ttm"))
    log_ratio = F.log(F.abs(ratio))
    log_earnings = F.log("close") - log_ratio
    # Adjusted closes drift slowly away from published EPS, so only a sudden `drift` counts.
    log_cols = {
        "level": log_ratio,
        "earnings": log_earnings,
        "drift": log_earnings - F.log(F.abs(eps)),
    }
    with_medians = _with_local_medians(
        rows, log_cols | {"sign": F.signum(F.nullif(ratio, F.lit(0)))}
    )

    gap = F.expr("earnings - usual_earnings")
    drift = F.expr("drift - usual_drift")
    equals_lag = {
        offset: ratio == F.lag(ratio, offset).over(date_window) for offset in (2, 1, -1)
    }
    is_unchanged = equals_lag[1] & (rows.close != F.lag("close").over(date_window))
    has_expected_sign = F.greatest(
        ratio * F.col("usual_sign") > 0, ratio * eps > 0, F.lit(False)
    )
    features = with_medians.select(
        *VALUATION_KEY,
        "month",
        ratio,
        F.expr("usual_sign * close / exp(usual_earnings)").alias("expected_pe"),
        F.expr("level - usual_level").alias("swing"),
        gap.alias("earnings_gap"),
        # Releases also contain errors, so they can confirm or refute a gap but not flag a row alone.
        (F.least(F.abs(drift), F.abs(gap)) * F.signum(drift)).alias("published_gap"),
        is_unchanged.alias("unchanged"),
        # A ratio may repeat once by chance, but rarely twice in a row.
        (is_unchanged & (equals_lag[2] | equals_lag[-1])).alias("unchanged_twice"),
        (~has_expected_sign).alias("odd_sign"),
    )
    sectors = symbols.select("ticker", "sector")
    return features.join(sectors, "ticker", "left").fillna({"sector": "unknown"})


def _with_local_medians(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the `values` columns and their centred rolling medians, named `usual_<name>`.

    A rolling median follows a persistent level shift but is robust to spikes.
    """
    window = (
        Window.partitionBy("ticker")
        .orderBy("date")
        .rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    )
    window_values = {
        f"usual_{name}": F.collect_list(name).over(window) for name in values
    }
    medians = {
        name: F.get(F.sort_array(name), F.shiftright(F.size(name), 1))
        for name in window_values
    }
    return rows.withColumns(values).withColumns(window_values).withColumns(medians)


def _learn_log_odds(features: DataFrame) -> dict[str, Column]:
    """Fit the mixture and return a column expression for each error type's log odds vs. a valid row.

    Gaps are binned in log2 steps of 0.5 and counted, so EM runs on a histogram of bounded size.
    """
    gaps = [F.abs(name) for name in _GAP_FEATURES]
    indicators = [F.col(name).cast("double") for name in _INDICATOR_FEATURES]
    binned_gaps = (F.pow(2.0, F.round(2 * F.log2(gap + 0.001)) / 2) for gap in gaps)
    histogram = np.array(
        features.groupBy(*binned_gaps, *indicators).count().collect(), dtype=float
    )
    histogram = histogram.reshape(-1, len(gaps) + len(indicators) + 1)

    log_odds = {}
    relative_params = (
        param - param[0] for param in _fit_mixture(histogram[:, :-1], histogram[:, -1])
    )
    for component, prior, slopes, offsets in zip(
        _MIXTURE_COMPONENTS, *(param.tolist() for param in relative_params)
    ):
        terms = (
            F.zeroifnull(x * a + b)
            for x, a, b in zip(gaps + indicators, slopes, offsets)
        )
        log_odds[component] = sum(terms, F.lit(prior))
    del log_odds["sound"]
    return log_odds


def _fit_mixture(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run EM and return each component's log weight and log-likelihood slopes and offsets.

    Each feature contributes `slope * value + offset`, or nothing if it is missing (NaN).
    """
    is_observed = np.isfinite(values)
    filled = np.nan_to_num(values)
    initial_weights, gap_multipliers, indicator_probs = map(
        np.array, zip(*_MIXTURE_COMPONENTS.values())
    )
    weights = initial_weights
    mean_gaps = gap_multipliers * _INITIAL_VALID_GAPS
    for _ in range(_MAX_STEPS):
        slopes = np.hstack(
            [-1 / mean_gaps, np.log(indicator_probs / (1 - indicator_probs))]
        )
        offsets = np.hstack([-np.log(mean_gaps), np.log(1 - indicator_probs)])
        log_joint = np.log(weights) + filled @ slopes.T + is_observed @ offsets.T
        soft_counts = counts * np.exp(
            log_joint.T - np.logaddexp.reduce(log_joint, axis=1)
        )
        previous_params = np.append(weights, mean_gaps)
        weights = (soft_counts.sum(axis=1) + _PRIOR_ROWS * initial_weights) / (
            soft_counts.sum() + _PRIOR_ROWS
        )
        gap_sums, gap_counts = (
            soft_counts @ matrix[:, : len(_GAP_FEATURES)]
            for matrix in (filled, is_observed)
        )
        mean_gaps = (gap_sums + _PRIOR_ROWS * gap_multipliers * mean_gaps[0]) / (
            gap_counts + _PRIOR_ROWS
        )
        if np.allclose(np.append(weights, mean_gaps), previous_params, rtol=_TOLERANCE):
            return np.log(weights), slopes, offsets
    raise ConvergenceError(
        f"the kinds of fault have not settled after {_MAX_STEPS} steps"
    )

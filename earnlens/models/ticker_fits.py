"""Models fitted to each ticker separately.

Iterative models shuffle the table once to collect an array per ticker, then iterate inside the
task. Iterating in Spark would need another shuffle per iteration until the slowest ticker converges.
"""

from __future__ import annotations

from itertools import accumulate, count
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import (
    select_monthly_rows,
    value_at_month_offset,
    valued_months,
)
from earnlens.functions.dates import month_from_number
from earnlens.functions.numbers import to_hundredths
from earnlens.models.arrays import collect_series_arrays
from earnlens.sources.schemas import VALUATION_TYPES

_CLIP_DEVIATIONS = 3

# A split must leave at least this many rows on each side and reduce the segment's cost to below
# this fraction of its original value.
_MIN_SEGMENT, _SPLIT_SHARE = 24, 0.75

# Enough iterations to find any slope that the stored types allow to within 1e-9.
_BISECTION_STEPS = 40


def mean_reversion_fit(valuations: DataFrame, min_pairs: int = 36) -> DataFrame:
    """Fit an AR(1) model to each ticker's monthly log ratio for its long-run level and half-life."""
    log_ratio = F.log("pe_ratio")
    pairs = valued_months(valuations).select(
        "ticker", value_at_month_offset(log_ratio, -1).alias("x"), log_ratio.alias("y")
    )
    fits = (
        pairs.where(F.isnotnull("x"))
        .groupBy("ticker")
        .agg(
            F.count("*").cast("int").alias("pairs"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("persistence"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
    )
    persistence = F.col("persistence")
    is_mean_reverting = (persistence > 0) & (persistence < 1)
    return (
        fits.where(F.col("varies") & (F.col("pairs") >= min_pairs))
        .drop("varies")
        .withColumn(
            "long_run_pe",
            F.when(is_mean_reverting, F.exp(F.col("intercept") / (1 - persistence))),
        )
        .withColumn(
            "half_life_months", F.when(is_mean_reverting, -1 / F.log2(persistence))
        )
    )


def clipped_normal_ratio(valuations: DataFrame) -> DataFrame:
    """Return the mean and range of each ticker's positive ratios after iterative sigma clipping."""

    @F.pandas_udf("kept bigint, rounds int, mean double, low bigint, high bigint")
    def clip_outliers(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(hundredths.tolist()) for hundredths in series])

    series = (
        valuations.where("pe_ratio > 0")
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(to_hundredths(F.col("pe_ratio")))).alias(
                "cents"
            )
        )
    )
    return series.withColumn("left", clip_outliers("cents")).select(
        "ticker",
        F.col("left.kept").alias("kept_rows"),
        (F.size("cents") - F.col("left.kept")).alias("clipped_rows"),
        "left.rounds",
        (F.col("left.mean") / 100).alias("normal_pe"),
        (F.col("left.low") / 100).cast(VALUATION_TYPES["pe_ratio"]).alias("low_pe"),
        (F.col("left.high") / 100).cast(VALUATION_TYPES["pe_ratio"]).alias("high_pe"),
    )


def _sigma_clip(values: list[int]) -> tuple[int, int, float, int, int]:
    """Sigma-clip sorted integers. The comparison is exact, so values on the threshold are kept."""
    prefix_sums = list(accumulate(values, initial=0))
    prefix_squares = list(accumulate(map(mul, values, values), initial=0))
    start, end = 0, len(values)
    for iteration in count():
        size = end - start
        total = prefix_sums[end] - prefix_sums[start]
        threshold = (
            _CLIP_DEVIATIONS**2
            * size
            * (size * (prefix_squares[end] - prefix_squares[start]) - total**2)
        )
        while (size * values[start] - total) ** 2 * (size - 1) > threshold:
            start += 1
        while (size * values[end - 1] - total) ** 2 * (size - 1) > threshold:
            end -= 1
        if end - start == size:
            return size, iteration, total / size, values[start], values[end - 1]


def robust_eps_growth(valuations: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit a trend to each ticker's log EPS by least absolute deviations, which is robust to typos."""

    @F.pandas_udf("intercept double, yearly_growth double, mean_abs_residual double")
    def fit_trends(months: pd.Series, levels: pd.Series) -> pd.DataFrame:
        fits = np.empty((len(months), 3))
        # Vectorize by stacking series of equal length as the rows of a matrix.
        for batch_indices in months.groupby(months.map(len)).indices.values():
            batch_months = np.stack(months.to_numpy()[batch_indices])
            fits[batch_indices] = _fit_lad_lines(
                (batch_months - batch_months[:, :1]) / 12,
                np.stack(levels.to_numpy()[batch_indices]),
            )
        return pd.DataFrame(fits)

    series = collect_series_arrays(
        select_monthly_rows(valuations).where("eps_ttm > 0"), level=F.log("eps_ttm")
    )
    eligible_series = series.withColumn("months", F.size("month")).where(
        F.col("months") >= min_months
    )
    fitted = eligible_series.withColumn("line", fit_trends("month", "level"))
    return fitted.select("ticker", "months", "line.*")


def _fit_lad_lines(years: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the intercept, slope and mean absolute residual of the LAD fit to each matrix row.

    For any slope the optimal intercept is the median residual, and the resulting loss is convex in
    the slope, which is found by bisection. The slope is too low while the upper half of the
    residuals is, on average, later in time than the lower half.
    """
    half = years.shape[1] // 2
    high = 12 * np.ptp(levels, axis=1, keepdims=True)
    low = -high
    for _ in range(_BISECTION_STEPS):
        slope = (low + high) / 2
        years_by_residual = np.take_along_axis(
            years, np.argpartition(levels - slope * years, half), axis=1
        )
        slope_too_low = (
            years_by_residual[:, ::-1][:, :half] - years_by_residual[:, :half]
        ).sum(axis=1, keepdims=True) > 0
        low = np.where(slope_too_low, slope, low)
        high = np.where(slope_too_low, high, slope)
    slope = (low + high) / 2
    residuals = levels - slope * years
    intercept = np.median(residuals, axis=1, keepdims=True)
    return np.hstack(
        [intercept, slope, np.abs(residuals - intercept).mean(axis=1, keepdims=True)]
    )


def ratio_level_segments(valuations: DataFrame) -> DataFrame:
    """Split each ticker's history at change points in its log ratio, using binary segmentation."""

    @F.pandas_udf("array<struct<first int, last int, months int, level double>>")
    def segment_series(months: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series(
            [_find_segments(month, level) for month, level in zip(months, levels)]
        )

    series = collect_series_arrays(valued_months(valuations), level=F.log("pe_ratio"))
    return series.select(
        "ticker", F.inline_outer(segment_series("month", "level"))
    ).select(
        "ticker",
        month_from_number(F.col("first")).alias("first_month"),
        month_from_number(F.col("last")).alias("last_month"),
        "months",
        F.exp("level").alias("level_pe"),
    )


def _find_segments(months: np.ndarray, levels: np.ndarray) -> list[dict]:
    size, mean = len(levels), levels.mean()
    if size >= 2 * _MIN_SEGMENT and levels.min() < levels.max():
        centred = levels - mean
        splits = np.arange(_MIN_SEGMENT, size - _MIN_SEGMENT + 1)
        # Reduction in the sum of squared deviations for each candidate split.
        gains = centred.cumsum()[splits - 1] ** 2 * size / (splits * (size - splits))
        if gains.max() > (1 - _SPLIT_SHARE) * (centred @ centred):
            split = splits[gains.argmax()]
            return _find_segments(months[:split], levels[:split]) + _find_segments(
                months[split:], levels[split:]
            )
    return [{"first": months[0], "last": months[-1], "months": size, "level": mean}]

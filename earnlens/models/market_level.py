"""Market P/E level, adjusted for changes in ticker composition from month to month."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import valued_months
from earnlens.models.arrays import (
    to_calendar_matrix,
    collect_series_arrays,
    sum_over_batches,
)


def market_valuation_level(valuations: DataFrame) -> DataFrame:
    """Estimate the month fixed effects in log ratio = ticker effect + month effect.

    Demeaning each series removes the ticker effects. That leaves least-squares normal equations
    with one row per month, which are aggregated across tasks in a single pass and solved exactly.
    Alternating least squares would need one pass per iteration.
    """
    ratios_df = valued_months(valuations)
    monthly_stats = ratios_df.groupBy("month", "date").agg(
        F.count("*").alias("tickers"), F.avg(F.log("pe_ratio")).alias("raw")
    )
    monthly_stats = monthly_stats.toArrow().sort_by("month")
    calendar, ticker_counts, raw_means = (
        monthly_stats[name].to_numpy() for name in ("month", "tickers", "raw")
    )

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        log_ratios = to_calendar_matrix(batch, "level", calendar)
        observed = np.isfinite(log_ratios).astype(float)
        overlap = observed.T @ (observed / observed.sum(axis=1, keepdims=True))
        demeaned_sums = np.nansum(
            log_ratios - np.nanmean(log_ratios, axis=1, keepdims=True), axis=0
        )
        return np.vstack([overlap, demeaned_sums])

    series_df = collect_series_arrays(ratios_df, level=F.log("pe_ratio")).drop("ticker")
    sums = sum_over_batches(
        series_df, build_normal_equations, (len(calendar) + 1, len(calendar))
    )
    month_effects = _solve_month_effects(sums[:-1], sums[-1], ticker_counts, raw_means)
    levels_table = pa.table(
        {
            "date": monthly_stats["date"],
            "tickers": ticker_counts,
            "raw_level": np.exp(raw_means),
            "adjusted_level": np.exp(month_effects),
        }
    )
    return valuations.sparkSession.createDataFrame(levels_table)


def _solve_month_effects(
    overlap: np.ndarray,
    demeaned_sums: np.ndarray,
    ticker_counts: np.ndarray,
    raw_means: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations so that ticker effects average 0 in each connected component.

    The effects are identified only up to a constant per component (months linked by shared
    tickers). The constraint requires a component's month effects to have the same row-weighted mean
    as its raw levels. Adding it to each of the component's equations makes the system nonsingular.
    """
    connected = overlap > 0
    for _ in range(len(raw_means).bit_length()):
        connected = connected.astype(float) @ connected > 0
    component_weights = connected * ticker_counts / (connected @ ticker_counts)[:, None]
    normal_matrix = np.eye(len(raw_means)) - overlap / ticker_counts[:, None]
    return np.linalg.solve(
        normal_matrix + component_weights,
        demeaned_sums / ticker_counts + component_weights @ raw_means,
    )

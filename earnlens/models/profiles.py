"""Recent P/E profile vectors per ticker, and their principal components."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import valued_months
from earnlens.models.arrays import to_dense_matrix, sum_over_batches
from earnlens.settings import DEFAULT_RUN, Run

_PROFILE_YEARS = 5

# Minimum fraction of months that must have a ratio for a ticker to get a profile.
_MIN_COVERAGE = 0.8


def recent_profiles(valuations: DataFrame, run: Run = DEFAULT_RUN) -> DataFrame:
    """Build each ticker's vector of demeaned monthly log ratios over the last five full years.

    Months without a ratio are filled with 0.
    """
    years = _profile_year_range(run)
    num_months = 12 * len(years)
    recent_df = valued_months(valuations).filter(
        F.col("date").between(date(years[0], 1, 1), date(years[-1], 12, 1))
    )
    map_entry = F.struct(F.col("month") - 12 * years[0], F.log("pe_ratio"))
    series_df = recent_df.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("levels"),
        F.avg(F.log("pe_ratio")).alias("mean"),
        (F.min("pe_ratio") < F.max("pe_ratio")).alias("varies"),
    )
    # A constant ratio must give exact zeros; subtracting its mean could leave rounding error.
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(num_months - 1)),
        lambda month: F.zeroifnull(
            F.when(series_df.varies, series_df.levels[month] - series_df["mean"])
        ),
    )
    eligible_df = series_df.filter(
        F.size("levels") >= round(_MIN_COVERAGE * num_months)
    )
    return eligible_df.select("ticker", profile.alias("profile"))


def common_valuation_factors(
    valuations: DataFrame, num_components: int = 3, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the profiles' leading principal components and their explained variance ratios.

    They are the eigenvectors of a months-by-months Gram matrix aggregated across tasks in one pass.
    """
    dates = [
        date(year, month, 1)
        for year in _profile_year_range(run)
        for month in range(1, 13)
    ]

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        profiles = to_dense_matrix(batch["profile"])
        return profiles.T @ profiles

    profiles_df = recent_profiles(valuations, run).select("profile")
    gram = sum_over_batches(profiles_df, compute_gram_matrix, (len(dates), len(dates)))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    k = num_components if gram.any() else 0
    explained_ratios = eigenvalues[::-1][:k] / (gram.trace() or 1)
    components = eigenvectors.T[::-1][:k]
    # An eigenvector's sign is arbitrary. Make its largest entry positive to keep reruns comparable.
    signs = np.sign(
        np.take_along_axis(components, np.abs(components).argmax(1, keepdims=True), 1)
    )
    loadings = pa.table(
        {
            "component": np.repeat(np.arange(1, k + 1, dtype=np.int32), len(dates)),
            "date": pa.array(dates * k, pa.date32()),
            "loading": (components * signs).ravel(),
            "explained_share": np.repeat(explained_ratios.clip(min=0), len(dates)),
        }
    )
    return valuations.sparkSession.createDataFrame(loadings)


def _profile_year_range(run: Run) -> range:
    return range(run.day.year - _PROFILE_YEARS, run.day.year)

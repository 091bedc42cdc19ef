"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.operators.prices import filter_valid_ticks
from earnlens.operators.selection import keep_last

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000

# Number of equal-frequency buckets in the pooled distribution, each covering 0.5%.
_NUM_QUANTILES = 200

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14


def approx_yearly_ratio_quantiles(
    valuations: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate yearly ratio quantiles across all tickers, with at most 0.1% rank error."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx(
        F.col("pe_ratio").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    yearly_quantiles = (
        valuations.filter(F.isnotnull("pe_ratio"))
        .groupBy(F.year("date").alias("year"))
        .agg(F.count("*").alias("ratio_count"), quantiles.alias("quantiles"))
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "quantiles")
    )
    return yearly_quantiles.select(
        "*", exploded_quantiles.alias("pct", "approx_pe")
    ).select("year", "pct", "ratio_count", "approx_pe")


def approx_pooled_percentile(valuations: DataFrame) -> DataFrame:
    """Estimate the percentile of each ticker's latest non-null ratio among all stored ratios.

    The estimate is accurate to within one percentage point.
    """
    non_null_ratios = valuations.filter(F.isnotnull("pe_ratio")).select(
        "ticker", "date", "pe_ratio"
    )
    midpoints = [(bucket + 0.5) / _NUM_QUANTILES for bucket in range(_NUM_QUANTILES)]
    cut_points = non_null_ratios.approxQuantile(
        "pe_ratio", midpoints, 1 / _QUANTILE_ACCURACY
    )
    latest_ratios = keep_last(non_null_ratios, ["ticker"], ["date"]).withColumn(
        "ratio", F.expr("double(pe_ratio)")
    )
    lower_cut_points = F.filter(
        F.lit(cut_points).cast("array<double>"),
        lambda cut_point: cut_point <= F.col("ratio"),
    )
    percentile = (F.size(lower_cut_points) * 100 / _NUM_QUANTILES).alias(
        "approx_percentile"
    )
    return latest_ratios.select(*non_null_ratios.columns, percentile)


def approx_traded_tickers(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct tickers with a price per day, month and year.

    Trades are scanned once to build daily HyperLogLog sketches, which are then merged by month
    and year.
    """
    daily_sketches = (
        filter_valid_ticks(ticks)
        .groupBy(F.col("ts").cast("date").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("sketch"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    periods = F.expr(
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'))"
        " AS (grain, period_start)"
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tickers"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )

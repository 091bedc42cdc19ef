"""Impute missing P/E ratios.

Earnings change slowly and prices are known, so a missing ratio is approximately the price divided
by the earnings implied by the nearest observed ratios (the anchors). A regression learns how to
weight that estimate as the anchors get more distant, how fast earnings drift in the meantime, and
when to fall back to the ticker's mean log ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.series import select_monthly_rows
from earnlens.models.regression import (
    EvaluatedPredictions,
    clamp,
    fit_predictor,
    mean_log_error,
)
from earnlens.session import materialize

# Each observed month is a training example. To simulate missing data, one of these values is
# sampled per side as the minimum distance to its anchor, in months. None means no anchor.
_TRAINING_GAPS = (1, 6, 36, None)

# A log ratio further than this from the ticker's mean is treated as a data entry error.
_MAX_LOG_DEVIATION = 1.2

# Anchor distance, in months, at which its weight in the features is halved.
_HALF_WEIGHT_MONTHS = 48

# Fallback estimate when the table contains no ratios.
_TYPICAL_RATIO = 15.0


def impute_missing_ratios(
    valuations: DataFrame, holdout_years: Sequence[int] = (2012, 2019)
) -> EvaluatedPredictions:
    """Impute all missing monthly ratios, and evaluate by masking and imputing `holdout_years`."""
    is_observed = (F.col("pe_ratio") > 0) & ~F.year("date").isin(*holdout_years)
    monthly_df = select_monthly_rows(valuations).select(
        "ticker",
        "date",
        "month",
        F.col("pe_ratio").alias("actual_pe"),
        F.log("close").alias("price"),
        F.when(is_observed, F.log("pe_ratio")).alias("level"),
    )
    monthly_df = materialize(_with_anchors(monthly_df))

    deviation = F.col("level") - F.col("usual")
    predicted_deviation = fit_predictor(
        monthly_df,
        _build_features(),
        F.when(F.abs(deviation) < _MAX_LOG_DEVIATION, deviation),
    )
    market_mean = monthly_df.agg(
        F.coalesce(F.avg("level"), F.log(F.lit(_TYPICAL_RATIO)))
    ).first()[0]
    estimate = F.exp(
        F.coalesce("usual", F.lit(market_mean))
        + clamp(predicted_deviation, 2 * _MAX_LOG_DEVIATION)
    )
    imputed_df = monthly_df.filter(
        "level IS NULL AND (actual_pe IS NULL OR actual_pe > 0)"
    ).withColumn("estimated_pe", estimate)
    metrics_df = imputed_df.filter(F.isnotnull("usual")).agg(
        F.count("actual_pe").alias("test_rows"),
        mean_log_error("estimated_pe", "actual_pe").alias("error"),
        mean_log_error(F.exp("usual"), "actual_pe").alias("usual_level_error"),
    )
    predictions_df = imputed_df.select("ticker", "date", "actual_pe", "estimated_pe")
    return EvaluatedPredictions(predictions_df, metrics_df.first().asDict())


def _with_anchors(monthly_df: DataFrame) -> DataFrame:
    """Add the ticker's mean log ratio (`usual`) and columns derived from each month's anchors.

    `implied` is the log ratio implied by the anchors, minus `usual`. `age` is their effective
    distance in months. `side` is 1 with only an earlier anchor, -1 with only a later one, else 0.
    """
    month = F.col("month")
    log_pe = F.col("level")
    mean_log_pe = F.col("usual")
    log_earnings = F.col("price") - log_pe
    anchor = F.when(
        log_earnings.isNotNull() & (F.abs(log_pe - mean_log_pe) < _MAX_LOG_DEVIATION),
        F.struct(month, log_earnings.alias("earnings")),
    )
    anchored_df = (
        monthly_df.withColumn("usual", F.avg(log_pe).over(Window.partitionBy("ticker")))
        .withColumn("anchor", anchor)
        .withColumns({"before": _nearest_anchor(1), "after": _nearest_anchor(-1)})
    )
    prev_gap = month - F.col("before.month")
    next_gap = F.col("after.month") - month
    interpolated = (
        F.col("before.earnings") * next_gap + F.col("after.earnings") * prev_gap
    ) / (prev_gap + next_gap)
    expected_earnings = F.coalesce(interpolated, "before.earnings", "after.earnings")
    return anchored_df.select(
        "ticker",
        "date",
        "actual_pe",
        "level",
        "usual",
        (F.col("price") - expected_earnings - mean_log_pe).alias("implied"),
        F.coalesce(
            prev_gap.cast("double") * next_gap / (prev_gap + next_gap),
            prev_gap,
            next_gap,
        ).alias("age"),
        (F.isnotnull("before").cast("int") - F.isnotnull("after").cast("int")).alias(
            "side"
        ),
    )


def _nearest_anchor(direction: int) -> Column:
    """Return the nearest earlier (1) or later (-1) anchor.

    For an observed month, anchors closer than its sampled training gap are skipped.
    """
    window = Window.partitionBy("ticker").orderBy(F.col("month") * direction)
    candidates = [
        (
            F.last("anchor", ignorenulls=True).over(
                window.rangeBetween(Window.unboundedPreceding, -gap)
            )
            if gap
            else F.lit(None)
        )
        for gap in _TRAINING_GAPS
    ]
    sampled_index = F.pmod(F.hash("ticker", "month", F.lit(direction)), len(candidates))
    return F.array(*candidates)[F.when(F.isnull("level"), 0).otherwise(sampled_index)]


def _build_features() -> list[Column]:
    implied = F.col("implied")
    age = F.col("age")
    side = F.col("side")
    weight = _HALF_WEIGHT_MONTHS / (_HALF_WEIGHT_MONTHS + age)
    interpolated = F.when(side == 0, implied)
    extrapolated = F.when(side != 0, implied)
    drift = F.when(implied.isNotNull(), side * age / 12)
    terms = [interpolated, interpolated * weight]
    terms += [
        term * weight**power for term in (extrapolated, drift) for power in (1, 2)
    ]
    return [F.zeroifnull(term) for term in terms]

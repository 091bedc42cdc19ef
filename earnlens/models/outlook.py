"""One-year-ahead P/E forecasts and derating risk.

Ratios tend to be mean-reverting, so the features measure a month's deviation from the ticker's
historical mean. To avoid look-ahead bias, they use only the current and earlier months. The models
are pooled across all tickers and trained only on months whose outcome was known before the cut-off.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import (
    value_at_month_offset,
    ticker_month_window,
    trailing_sum,
    valued_months,
)
from earnlens.models.regression import (
    EvaluatedPredictions,
    clamp,
    fit_predictor,
    mean_log_error,
)
from earnlens.operators.sequences import with_ordered_analytics
from earnlens.session import materialize

CUT_OFF = date(2018, 1, 1)
HORIZON_MONTHS = 12

# A log ratio further than this from the ticker's mean is more likely bad data than a market move.
_MAX_LOG_DEVIATION = 0.9


def ratio_forecast(
    valuations: DataFrame, cut_off: date = CUT_OFF
) -> EvaluatedPredictions:
    """Forecast the ratio a year ahead for every month from `cut_off` on."""
    train_df, test_df = _split(valuations, cut_off)
    # Clamp the target so that a data entry error counts only as the largest plausible move.
    target = F.col("usual") + clamp(
        F.log("actual_pe") - F.col("usual"), _MAX_LOG_DEVIATION
    )
    predicted_change = fit_predictor(
        train_df, _build_features(), target - F.col("level")
    )
    forecast = F.exp(clamp(F.col("level") + predicted_change, 15)).alias("forecast_pe")
    forecasts_df = test_df.select("ticker", "date", "pe_ratio", forecast, "actual_pe")
    metrics_df = forecasts_df.agg(
        F.count("actual_pe").alias("test_rows"),
        mean_log_error("forecast_pe", "actual_pe").alias("error"),
        mean_log_error("pe_ratio", "actual_pe").alias("no_change_error"),
    )
    return EvaluatedPredictions(forecasts_df, metrics_df.first().asDict())


def derating_risk(
    valuations: DataFrame, cut_off: date = CUT_OFF
) -> EvaluatedPredictions:
    """Predict the probability that the ratio is at least 20% lower a year later.

    Predictions cover every month from `cut_off` on.
    """
    train_df, test_df = _split(valuations, cut_off)
    is_derated = F.col("actual_pe") * 5 <= F.col("pe_ratio") * 4
    log_odds = fit_predictor(train_df, _build_features(), is_derated, family="binomial")
    risk = (1 / (1 + F.exp(-log_odds))).alias("risk")
    risks_df = test_df.select("ticker", "date", risk, is_derated.alias("derated"))
    return EvaluatedPredictions(risks_df, _area_under_roc(risks_df))


def _split(valuations: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    """Compute point-in-time feature inputs and split the months into training and test sets."""
    log_pe = F.col("level")
    expanding_window = ticker_month_window()
    monthly_df = materialize(
        valued_months(valuations)
        .withColumn("level", F.log("pe_ratio"))
        .select(
            "ticker",
            "date",
            "pe_ratio",
            "level",
            F.count("*").over(expanding_window).alias("age"),
            F.avg(log_pe).over(expanding_window).alias("usual"),
            (trailing_sum(log_pe, 12) / trailing_sum(F.lit(1), 12)).alias("lately"),
            value_at_month_offset("pe_ratio", HORIZON_MONTHS).alias("actual_pe"),
        )
    )
    train_df = monthly_df.filter(F.add_months("date", HORIZON_MONTHS) < cut_off)
    return train_df, monthly_df.filter(F.col("date") >= cut_off)


def _build_features() -> list[Column]:
    deviation = F.col("level") - F.col("usual")
    clamped_deviation = clamp(deviation, _MAX_LOG_DEVIATION)
    # The mean of a short history is unreliable, so shrink it towards the level of all tickers.
    shrinkage = 12 / (12 + F.col("age"))
    drift = clamp(F.col("lately") - F.col("usual"), _MAX_LOG_DEVIATION)
    return [
        clamped_deviation,
        deviation - clamped_deviation,
        drift,
        shrinkage,
        shrinkage * clamped_deviation,
        shrinkage * F.col("usual"),
    ]


def _area_under_roc(risks_df: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC: the probability that a derated month outranks a non-derated one by risk.

    Ties count as half.
    """
    class_counts_df = risks_df.groupBy("risk").agg(
        F.count_if("derated").cast("double").alias("hits"),
        F.count_if(~F.col("derated")).cast("double").alias("misses"),
    )
    ranked_df = with_ordered_analytics(
        class_counts_df, [], ["risk"], sum_before=F.col("misses")
    )
    auc_df = ranked_df.withColumn(
        "lower", F.col("sum_before") + F.col("misses") / 2
    ).selectExpr(
        "bigint(sum(hits + misses)) AS test_rows",
        "try_divide(sum(hits * lower), sum(hits) * sum(misses)) AS area_under_roc",
    )
    return auc_df.first().asDict()

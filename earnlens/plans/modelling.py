"""Queries that fit a model to the stored valuations."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from earnlens.models import (
    clusters,
    imputation,
    market_level,
    neighbours,
    outlook,
    peers,
    profiles,
    regimes,
    suspects,
    ticker_fits,
)
from earnlens.models.regression import EvaluatedPredictions
from earnlens.session import get_checkpoint_dir
from earnlens.settings import DEFAULT_RUN, Run
from earnlens.sources.landing import Inputs, Landing
from earnlens.sources.reports import Reports

log = logging.getLogger(__name__)


def clipped_normal_ratio(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate each ticker's normal P/E range, excluding outliers such as typos and bubbles."""
    return ticker_fits.clipped_normal_ratio(_read_stored_valuations(spark, folder))


def robust_eps_growth(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate long-run EPS growth per ticker with a trend fit that is robust to P/E typos."""
    return ticker_fits.robust_eps_growth(_read_stored_valuations(spark, folder))


def ratio_level_segments(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Segment each ticker's history at P/E change points to avoid comparing across level shifts."""
    return ticker_fits.ratio_level_segments(_read_stored_valuations(spark, folder))


def mean_reversion_fit(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate how quickly each ticker's P/E reverts to its long-run mean."""
    return ticker_fits.mean_reversion_fit(_read_stored_valuations(spark, folder))


def market_valuation_level(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Estimate a monthly market P/E, controlling for tickers that enter, exit or lack a ratio."""
    return market_level.market_valuation_level(_read_stored_valuations(spark, folder))


def peer_comovement(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Measure the correlation of P/E changes between tickers on the same feed."""
    return peers.peer_comovement(
        _read_stored_valuations(spark, folder),
        Landing.at(spark, folder).read("symbols"),
    )


def closest_peers(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Return each ticker's top five peers on the same feed by correlation of P/E changes."""
    return peers.closest_peers(
        _read_stored_valuations(spark, folder),
        Landing.at(spark, folder).read("symbols"),
    )


def approx_similar_histories(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by recent P/E history."""
    recent_profiles = profiles.recent_profiles(
        _read_stored_valuations(spark, folder), run
    )
    return neighbours.find_nearest_profiles(recent_profiles).nearest


def common_valuation_factors(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract the three factors that explain the most variance in recent P/E across tickers."""
    return profiles.common_valuation_factors(
        _read_stored_valuations(spark, folder), run=run
    )


def valuation_profile_clusters(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Group tickers into six clusters by P/E level, volatility and relative valuation."""
    return clusters.valuation_profile_clusters(_read_stored_valuations(spark, folder))


def ratio_forecast(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Forecast P/E one year ahead from 2018 on. Report the error against a no-change baseline."""
    return _report_metrics(
        "ratio_forecast", outlook.ratio_forecast(_read_stored_valuations(spark, folder))
    )


def derating_risk(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Predict the probability that a P/E is 20% lower one year later. Report the ROC AUC."""
    return _report_metrics(
        "derating_risk", outlook.derating_risk(_read_stored_valuations(spark, folder))
    )


def impute_missing_ratios(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Impute missing P/E ratios. Report the error on a two-year holdout set."""
    imputed = imputation.impute_missing_ratios(_read_stored_valuations(spark, folder))
    return _report_metrics("impute_missing_ratios", imputed)


def latent_valuation_regimes(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Infer the latent monthly market regime (crash, calm or boom) and transition probabilities."""
    return regimes.market_regimes(_read_stored_valuations(spark, folder))


def ticker_valuation_regimes(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Infer each ticker's latent monthly regime to identify ticker-specific downturns."""
    return regimes.ticker_regimes(_read_stored_valuations(spark, folder))


def suspect_ratio_scores(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Score how likely each stored P/E is a typo or feed error, to prioritise manual review."""
    landing = Landing.at(spark, folder)
    return suspects.suspect_ratio_scores(
        _read_stored_valuations(spark, folder),
        landing.read("published_eps"),
        landing.read("symbols"),
    )


def model_reports(spark: SparkSession, query: str) -> Reports:
    """Return the report store where a model query publishes each run's holdout `metrics`."""
    return Reports(spark, f"{get_checkpoint_dir(spark)}/earnlens/reports/{query}")


def _read_stored_valuations(spark: SparkSession, folder: Inputs) -> DataFrame:
    return Landing.at(spark, folder).read("stored_valuations")


def _report_metrics(model: str, result: EvaluatedPredictions) -> DataFrame:
    spark = result.predictions.sparkSession
    values = pa.array(result.metrics.values(), pa.float64())
    metrics_df = spark.createDataFrame(
        pa.table({"metric": list(result.metrics), "value": values})
    )
    reports = model_reports(spark, model).publish({"metrics": metrics_df.coalesce(1)})
    log.info(
        "%s on held-out rows: %s; see %s",
        model,
        result.metrics,
        reports.path("metrics"),
    )
    return result.predictions

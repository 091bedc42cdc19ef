"""Cluster tickers by the mean, volatility and latest deviation from the mean of their log P/E."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import valued_months
from earnlens.errors import ConvergenceError
from earnlens.session import materialize

log = logging.getLogger(__name__)

CLUSTER_FEATURES = ("log_level", "log_spread", "log_stretch")

# K-means can converge to a poor local optimum. Run it up to _STARTS times while a cluster is empty
# or the unexplained variance ratio exceeds _UNEXPLAINED. Warn or raise if no run is good enough.
_STARTS, _UNEXPLAINED = 6, 0.5
_MAX_STEPS = 1_000

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def valuation_profile_clusters(
    valuations: DataFrame, clusters: int = 6, min_months: int = 36
) -> DataFrame:
    """Cluster tickers by running k-means on their standardised features."""
    log_pe = F.log("pe_ratio")
    features_df = (
        valued_months(valuations)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("months"),
            F.avg(log_pe).alias("log_level"),
            F.stddev_samp(log_pe).alias("log_spread"),
            (F.max_by(log_pe, "month") - F.avg(log_pe)).alias("log_stretch"),
        )
    )
    features_df = materialize(
        features_df.filter(F.col("months") >= min_months).drop("months")
    )

    moments = (F.array(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES)
    num_tickers, *feature_stats = features_df.agg(F.count("*"), *moments).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, feature_stats)
        if num_tickers and stddev > _CONSTANT_TOLERANCE
    ]
    # Round so that identical histories map to the same point regardless of summation order.
    points_df = features_df.withColumn(
        "point", F.array(F.lit(0.0), *(F.round(z, 9) for z in z_scores))
    )

    centroids = [
        row.point for row in points_df.select("point").distinct().take(clusters + 1)
    ]
    if len(centroids) > clusters:
        centroids = _fit_centroids(
            points_df, clusters, variance=num_tickers * len(z_scores)
        )
    return points_df.select(
        "ticker",
        *CLUSTER_FEATURES,
        _nearest_centroid(sorted(centroids)).alias("cluster_no"),
    )


def _fit_centroids(
    points_df: DataFrame, clusters: int, variance: float
) -> list[list[float]]:
    vectors_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
    candidates = []
    for attempt in range(_STARTS):
        kmeans = KMeans(
            k=clusters,
            initSteps=2 + attempt,
            maxIter=_MAX_STEPS,
            tol=3e-3,
            seed=attempt,
        )
        model = kmeans.fit(vectors_df)
        num_non_empty = sum(map(bool, model.summary.clusterSizes))
        if model.summary.numIter < _MAX_STEPS and num_non_empty == clusters:
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
            candidates.append((model.summary.trainingCost / variance, centroids))
            if candidates[-1][0] <= _UNEXPLAINED:
                return centroids
    if not candidates:
        raise ConvergenceError(
            f"none of {_STARTS} starts has settled on {clusters} clusters"
        )
    unexplained_ratio, centroids = min(candidates)
    log.warning(
        "the tickers cluster poorly: %.0f%% of the variance is left",
        100 * unexplained_ratio,
    )
    return centroids


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    if not centroids:
        return F.lit(0)
    squared_distances = F.array(
        *(
            sum((F.col("point")[axis] - x) ** 2 for axis, x in enumerate(c))
            for c in centroids
        )
    )
    return (
        F.array_position(squared_distances, F.array_min(squared_distances)).cast("int")
        - 1
    )

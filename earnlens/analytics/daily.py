"""Daily P/E ratios computed from trades and published earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnlens.operators.prices import daily_closes


def daily_ratio_as_known(ticks: DataFrame, published_earnings: DataFrame) -> DataFrame:
    """Divide each trading day's close by the latest period's EPS published before that day.

    This is an as-of join: closes and releases are each reduced to one row per ticker and day, then
    unioned, and a running maximum selects the applicable release. A range join would match every
    day with every earlier release.
    """
    release = F.struct("date", "published_on", "release_id", "eps_ttm")
    releases = (
        published_earnings.filter(F.isnotnull("eps_ttm"))
        .groupBy("ticker", F.date_add("published_on", 1).alias("trade_day"))
        .agg(F.max(release).alias("release"))
    )
    events = daily_closes(ticks).unionByName(releases, allowMissingColumns=True)
    latest_release = F.max("release").over(
        Window.partitionBy("ticker").orderBy("trade_day")
    )
    eps = F.col("known.eps_ttm")
    return (
        events.withColumn("known", latest_release)
        .filter(F.isnotnull("close"))
        .select(
            "ticker",
            "trade_day",
            "close",
            F.col("known.date").alias("eps_date"),
            eps,
            F.when(eps > 0, F.col("close") / eps).alias("pe_ratio"),
        )
    )

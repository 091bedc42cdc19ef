"""Queries that run a streaming job over all landed data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnlens.plans.storage import create_working_copy
from earnlens.session import new_scratch_path
from earnlens.settings import DEFAULT_RUN, Run
from earnlens.sources.landing import Inputs, Landing
from earnlens.sources.layout import MONTHLY_PARTITION_SPEC
from earnlens.streaming import bars, jumps, monitors, upserts


def refresh_stream(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Apply each landed quote to its month and return the updated valuation table."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing, MONTHLY_PARTITION_SPEC)
    upserts.refresh_stream(landing, table, run).awaitTermination()
    return table.read()


def stream_staged_upserts(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Upsert streamed staged rows, keeping the latest per key, and return the valuation table."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing, MONTHLY_PARTITION_SPEC)
    upserts.stream_staged_upserts(landing, table).awaitTermination()
    return table.read()


def stream_monthly_bars(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Maintain monthly bars from a stream with late, out-of-order and duplicate trades."""
    path = new_scratch_path(spark, "monthly-bars")
    bars.stream_monthly_bars(Landing.at(spark, folder), path).awaitTermination()
    return bars.read_monthly_bars(spark, path)


def stream_live_valuations(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Compute last price, live P/E and implied EPS per ticker and month from trades and quotes."""
    path = new_scratch_path(spark, "live-valuations")
    bars.stream_live_valuations(Landing.at(spark, folder), path).awaitTermination()
    return bars.read_live_valuations(spark, path)


def stream_feed_health(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Count each feed's daily successes and failures, and alert on days with no success."""
    path = new_scratch_path(spark, "feed-health")
    monitors.stream_feed_health(Landing.at(spark, folder), path).awaitTermination()
    return monitors.read_feed_health(spark, path)


def stream_feed_status(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Report whether each feed is down as of its latest response, and when it last succeeded."""
    path = new_scratch_path(spark, "feed-status")
    monitors.stream_feed_status(Landing.at(spark, folder), path).awaitTermination()
    return monitors.read_feed_status(spark, path)


def stream_valuation_alerts(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Emit one alert per day when a live P/E is extremely low or high versus stored history."""
    landing = Landing.at(spark, folder)
    path = new_scratch_path(spark, "valuation-alerts")
    stored_df = landing.read("stored_valuations")
    monitors.stream_valuation_alerts(landing, stored_df, path).awaitTermination()
    return monitors.read_valuation_alerts(spark, path)


def stream_ratio_jumps(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Detect large jumps between consecutive live quotes, which usually indicate a feed error."""
    path = new_scratch_path(spark, "ratio-jumps")
    jumps.stream_ratio_jumps(Landing.at(spark, folder), path).awaitTermination()
    return jumps.read_ratio_jumps(spark, path)

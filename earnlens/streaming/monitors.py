"""Streaming queries that monitor quote feed health and alert on extreme valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnlens.functions.dates import utc_day
from earnlens.operators import feeds
from earnlens.operators.lookup import Lookup
from earnlens.operators.quotes import (
    scan_quote_snapshots,
    extract_symbol_quotes,
    triage_responses,
)
from earnlens.session import materialize
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import MONTHLY_PARTITION_SPEC, TableLayout
from earnlens.streaming.runner import start
from earnlens.streaming.totals import update_totals_idempotently

_FEED_HEALTH_LAYOUT = TableLayout(
    "feed_id bigint, fetch_day date, responses bigint, ok bigint, no_response bigint, "
    "http_error bigint, not_json bigint, bad_body bigint, no_data bigint, alert boolean",
    key=["feed_id", "fetch_day"],
    time="fetch_day",
    filing=MONTHLY_PARTITION_SPEC,
)
_FEED_STATUS_LAYOUT = TableLayout(
    "feed_id bigint, last_fetched_at timestamp, last_outcome string, last_ok_at timestamp, "
    "down boolean",
    key=["feed_id"],
    time=None,
)
_ALERTS_LAYOUT = TableLayout(
    "ticker string, alert_day date, side string, quotes bigint, snapshot_id bigint, "
    "fetched_at timestamp, pe_ratio double",
    key=["ticker", "alert_day", "side"],
    time="alert_day",
    filing=MONTHLY_PARTITION_SPEC,
)


def stream_feed_health(
    landing: Landing, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily outcome counts per feed at `path`. A late-arriving success clears an alert."""
    table = KeyedTable(landing.spark, path, _FEED_HEALTH_LAYOUT)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        update_totals_idempotently(
            triage_responses(responses),
            batch_id,
            table,
            id_column="snapshot_id",
            day=utc_day("fetched_at"),
            summarise=feeds.daily_outcomes,
            combine=feeds.merge_outcomes,
        )

    return start(
        landing.stream("quote_responses"), table, "health", process_batch, interval
    )


def read_feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the outcome counts written to `path` by `stream_feed_health`."""
    return KeyedTable(spark, path, _FEED_HEALTH_LAYOUT).read()


def stream_feed_status(
    landing: Landing, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each feed's current up/down status at `path`. The state store has one row per feed."""
    table = KeyedTable(landing.spark, path, _FEED_STATUS_LAYOUT)

    def process_batch(updates: DataFrame, _: int) -> None:
        table.upsert(materialize(updates))

    status = feeds.feed_status(scan_quote_snapshots(landing.stream("quote_responses")))
    return start(status, table, "status", process_batch, interval)


def read_feed_status(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed statuses written to `path` by `stream_feed_status`."""
    return KeyedTable(spark, path, _FEED_STATUS_LAYOUT).read()


def stream_valuation_alerts(
    landing: Landing, valuations: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per ticker, day and side at `path` for extremely low or high P/E ratios.

    Thresholds are computed from `valuations` once, when the stream starts.
    """
    table = KeyedTable(landing.spark, path, _ALERTS_LAYOUT)
    symbols = landing.read("symbols").select("symbol", "ticker")
    thresholds = Lookup(feeds.alert_thresholds(valuations).join(symbols, "ticker"))

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        update_totals_idempotently(
            feeds.find_extreme_quotes(
                thresholds.join(extract_symbol_quotes(responses), "symbol")
            ),
            batch_id,
            table,
            id_column="snapshot_id",
            day=F.col("alert_day"),
            summarise=feeds.merge_alerts,
            combine=feeds.merge_alerts,
        )

    return start(
        landing.stream("quote_responses"), table, "alerts", process_batch, interval
    )


def read_valuation_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written to `path` by `stream_valuation_alerts`."""
    return KeyedTable(spark, path, _ALERTS_LAYOUT).read()

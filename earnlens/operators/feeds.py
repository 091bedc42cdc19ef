"""Quote feed monitoring: outages, schema drift and anomalous quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnlens.functions import json_values
from earnlens.functions.dates import utc_day, utc_month
from earnlens.operators.lookup import Lookup
from earnlens.operators.medians import with_median_of_others
from earnlens.operators.quotes import (
    FETCH_ORDER,
    OUTCOMES,
    explode_entries,
    scan_quote_snapshots,
)
from earnlens.operators.selection import keep_last
from earnlens.operators.sequences import with_ordered_analytics
from earnlens.session import materialize

# A quote is a jump if its ratio to the previous quote falls outside these bounds.
JUMP_DOWN, JUMP_UP = 0.8, 1.25


def feed_outages(triaged: DataFrame) -> DataFrame:
    """Return each feed's runs of consecutive failed responses, with their recovery times.

    This is a gaps-and-islands query: the failures in a run and the success that ends it all have
    the same number of preceding successes, so that count identifies the run.
    """
    is_ok = F.col("outcome") == "ok"
    responses = triaged.select("feed_id", *FETCH_ORDER, "outcome")
    with_run_ids = with_ordered_analytics(
        responses, ["feed_id"], FETCH_ORDER, sum_before=is_ok.cast("int")
    )
    runs = with_run_ids.groupBy("feed_id", "sum_before").agg(
        F.min(F.when(~is_ok, F.struct(*FETCH_ORDER, "outcome"))).alias("first"),
        F.max(F.when(~is_ok, F.col("fetched_at"))).alias("last_failed_at"),
        F.max(F.when(is_ok, F.col("fetched_at"))).alias("recovered_at"),
        F.count_if(~is_ok).alias("failures"),
    )
    return runs.filter("failures > 0").select(
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        "feed_id",
        F.col("first.fetched_at").alias("started_at"),
        "last_failed_at",
        "recovered_at",
        "failures",
        F.col("first.outcome").alias("first_outcome"),
    )


def feed_status(snapshots: DataFrame) -> DataFrame:
    """Return each feed's last response, last success, and whether it is down as of that response.

    Duplicates do not affect the result, so this can run on a stream without deduplication state.
    """
    succeeded_at = F.when(F.col("outcome") == "ok", F.col("fetched_at"))
    latest = snapshots.groupBy("feed_id").agg(
        F.max(F.struct(*FETCH_ORDER, "outcome")).alias("last"),
        F.max(succeeded_at).alias("last_ok_at"),
    )
    return latest.select(
        "feed_id",
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.outcome").alias("last_outcome"),
        "last_ok_at",
        (F.col("last.outcome") != "ok").alias("down"),
    )


def daily_outcomes(triaged: DataFrame) -> DataFrame:
    """Count responses by outcome per feed and UTC day. `triaged` must already be deduplicated."""
    by_day = triaged.groupBy("feed_id", utc_day("fetched_at").alias("fetch_day"))
    return by_day.agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
    )


def merge_outcomes(parts: DataFrame) -> DataFrame:
    """Sum partial `daily_outcomes`, adding a total and an alert for days with no usable response."""
    daily_totals = parts.groupBy("feed_id", "fetch_day").agg(
        *(F.sum(n).alias(n) for n in OUTCOMES)
    )
    return daily_totals.withColumns(
        {"responses": sum(map(F.col, OUTCOMES)), "alert": F.col("ok") == 0}
    )


def feed_key_drift(responses: DataFrame) -> DataFrame:
    """Count entries per feed, month, JSON key and JSON type to reveal schema drift."""
    members = F.flatten(F.array_compact(F.transform("data", json_values.members)))
    key_types = F.transform(
        members,
        lambda member: F.struct(
            member["key"].alias("key_name"),
            json_values.json_type(member["value"]).alias("json_type"),
        ),
    )
    exploded = scan_quote_snapshots(responses).select(
        "feed_id",
        *FETCH_ORDER,
        F.posexplode(F.sort_array(key_types)).alias("at", "member"),
    )
    # Equal members are adjacent after sorting, so their position range gives their count. Unlike
    # a row count, this is unaffected when a response is ingested twice.
    per_response = exploded.groupBy(
        "feed_id", *FETCH_ORDER, "member.key_name", "member.json_type"
    )
    entry_counts = per_response.agg((F.max("at") - F.min("at") + 1).alias("entries"))
    month = utc_month("fetched_at").alias("month_start")
    return entry_counts.groupBy("feed_id", month, "key_name", "json_type").agg(
        F.sum("entries").alias("entries"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def unmapped_feed_names(responses: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return symbols sent by the feeds that do not map to any tracked ticker."""
    feed_symbols = (
        explode_entries(responses).select("symbol", *FETCH_ORDER).filter("symbol != ''")
    )
    tracked = Lookup(
        symbols.select("symbol").distinct().withColumn("tracked", F.lit(True))
    )
    unmapped = (
        tracked.join(feed_symbols, "symbol", "left_anti")
        .groupBy(F.col("symbol").alias("feed_name"))
        .agg(
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    trimmed = tracked.join(
        unmapped.withColumn("symbol", F.trim("feed_name")), "symbol", "left"
    )
    return trimmed.select(
        *unmapped.columns, F.isnotnull("tracked").alias("matches_when_trimmed")
    )


def with_previous_quote(quotes: DataFrame) -> DataFrame:
    """Add the ticker's prior quote from any feed as a `previous` struct. Quotes must be distinct."""
    return with_ordered_analytics(
        quotes, ["ticker"], FETCH_ORDER, previous=F.struct(quotes.columns)
    )


def find_ratio_jumps(quotes_with_previous: DataFrame) -> DataFrame:
    """Return the positive quotes whose ratio to their `previous` quote is outside the jump bounds."""
    change_factor = F.col("pe_ratio") / F.col("previous.pe_ratio")
    return quotes_with_previous.filter(
        ~change_factor.between(JUMP_DOWN, JUMP_UP)
    ).select(
        "ticker",
        "snapshot_id",
        "fetched_at",
        "pe_ratio",
        F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        F.col("previous.pe_ratio").alias("previous_pe"),
    )


def feed_disagreement(
    quotes: DataFrame, min_feeds: int = 3, limit_pct: float = 5.0
) -> DataFrame:
    """Measure each feed's deviation from the others on symbols quoted by at least `min_feeds` feeds.

    For each symbol and UTC day, a feed's last positive quote is compared with the median of the
    other feeds. `outliers` counts the comparisons that deviate by more than `limit_pct`.
    """
    group_cols = ["symbol", "day"]
    positive_quotes = quotes.filter("pe_ratio > 0").withColumn(
        "day", utc_day("fetched_at")
    )
    latest_quotes = materialize(
        keep_last(positive_quotes, [*group_cols, "feed_id"], FETCH_ORDER).drop(
            *FETCH_ORDER
        )
    )
    compared = with_median_of_others(latest_quotes, group_cols, "pe_ratio")
    compared = compared.filter(F.col("others") >= min_feeds - 1)
    deviation_pct = 100 * (F.col("pe_ratio") / F.col("median_of_others") - 1)
    return compared.groupBy("feed_id").agg(
        F.count("*").alias("comparisons"),
        F.count_if(F.abs(deviation_pct) > limit_pct).alias("outliers"),
        F.avg(F.when(F.abs(deviation_pct) <= limit_pct, deviation_pct)).alias(
            "usual_bias_pct"
        ),
        F.max(F.abs(deviation_pct)).alias("worst_gap_pct"),
    )


def alert_thresholds(
    valuations: DataFrame, percent: int = 90, min_rows: int = 36
) -> DataFrame:
    """Compute each ticker's lower and upper percentile thresholds from its positive ratios.

    A quote beyond a threshold is lower (or higher) than at least `percent` percent of that history.
    Precomputing two values per ticker avoids joining each quote to the full history.
    """
    ticker_window = Window.partitionBy("ticker")
    row_count = F.col("rows")
    rank = F.col("place")
    ratio = F.col("pe_ratio").cast("double")
    ranked = (
        valuations.filter("pe_ratio > 0")
        .withColumn("place", F.row_number().over(ticker_window.orderBy("pe_ratio")))
        .withColumn("rows", F.count("*").over(ticker_window))
    )
    cutoff_rank = F.ceil(row_count * percent / 100)
    return (
        ranked.filter(row_count >= min_rows)
        .groupBy("ticker")
        .agg(
            F.max(F.when(rank == row_count - cutoff_rank + 1, ratio)).alias(
                "cheap_below"
            ),
            F.max(F.when(rank == cutoff_rank, ratio)).alias("dear_above"),
        )
    )


def find_extreme_quotes(quotes: DataFrame) -> DataFrame:
    """Return one alert per positive quote that breaches the `alert_thresholds` joined to it."""
    ratio = F.col("pe_ratio")
    side = F.when(ratio > F.col("dear_above"), "dear").when(
        ratio < F.col("cheap_below"), "cheap"
    )
    return quotes.filter((ratio > 0) & side.isNotNull()).select(
        "ticker",
        utc_day("fetched_at").alias("alert_day"),
        side.alias("side"),
        F.lit(1).alias("quotes"),
        *FETCH_ORDER,
        ratio,
    )


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts into one per ticker, day and side, with the quote count and earliest quote."""
    merged = alerts.groupBy("ticker", "alert_day", "side").agg(
        F.sum("quotes").alias("quotes"),
        F.min(F.struct(*FETCH_ORDER, "pe_ratio")).alias("first"),
    )
    return merged.select("ticker", "alert_day", "side", "quotes", "first.*")

"""Streaming detection of P/E ratio jumps between a ticker's consecutive quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnlens.functions.dates import utc_day
from earnlens.operators import feeds
from earnlens.operators.lookup import Lookup
from earnlens.operators.quotes import extract_live_ratio
from earnlens.operators.selection import upsert_rows
from earnlens.session import materialize
from earnlens.sources.keyed_table import AppendOnlyTable, KeyedTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import MONTHLY_PARTITION_SPEC, Filing, Grain, TableLayout
from earnlens.streaming.runner import start

_QUOTE_SCHEMA = (
    "ticker string, snapshot_id bigint, fetched_at timestamp, pe_ratio double"
)
_KEY = ["ticker", "snapshot_id"]
_DAY = ["ticker", "day"]
_JUMPS_LAYOUT = TableLayout(
    f"{_QUOTE_SCHEMA}, previous_snapshot_id bigint, previous_pe double",
    _KEY,
    "fetched_at",
    MONTHLY_PARTITION_SPEC,
)
_QUOTES_LAYOUT = TableLayout(
    f"{_QUOTE_SCHEMA}, day date", _KEY, "day", Filing(Grain.DAY)
)
_QUOTED_DAYS_LAYOUT = TableLayout("ticker string, day date", _DAY, "day")


def stream_ratio_jumps(
    landing: Landing, path: str, interval: str | None = None
) -> StreamingQuery:
    """Flag quotes whose P/E ratio jumps from the previous quote, and write the flags to `path`.

    A late quote can add, update or remove a flag, but only its own and the next quote's. All
    quotes are therefore archived by day. Each batch reads the days of its own quotes plus the
    nearest earlier and later days with quotes, however large the gap, and rewrites only the
    partitions containing the affected flags.
    """
    flags = KeyedTable(landing.spark, path, _JUMPS_LAYOUT)
    archive = AppendOnlyTable(landing.spark, f"{flags.path}/quotes", _QUOTES_LAYOUT)
    day_index = AppendOnlyTable(
        landing.spark, f"{flags.path}/quoted_days", _QUOTED_DAYS_LAYOUT
    )

    def process_batch(responses: DataFrame, _: int) -> None:
        quotes = extract_live_ratio(responses, landing.read("symbols")).filter(
            "pe_ratio > 0"
        )
        new_quotes = materialize(quotes.withColumn("day", utc_day("fetched_at")))
        new_days = materialize(new_quotes.select(_DAY).distinct())
        neighbor_days = Lookup(_find_neighboring_quote_days(new_days, day_index))
        neighbor_quotes = neighbor_days.join(
            archive.read(archive.cells_of(neighbor_days.table)), _DAY, "left_semi"
        )

        existing, incoming = (
            df.withColumn("is_new", F.lit(df is new_quotes))
            for df in (neighbor_quotes, new_quotes)
        )
        with_previous = feeds.with_previous_quote(upsert_rows(existing, incoming, _KEY))
        flags.merge(
            materialize(with_previous.filter("is_new OR previous.is_new")),
            _recompute_jump_flags,
        )
        archive.insert_new(new_quotes)
        day_index.insert_new(new_days)

    return start(
        landing.stream("quote_responses"), flags, "jumps", process_batch, interval
    )


def read_ratio_jumps(spark: SparkSession, path: str) -> DataFrame:
    """Read the flags written to `path` by `stream_ratio_jumps`."""
    return KeyedTable(spark, path, _JUMPS_LAYOUT).read()


def _find_neighboring_quote_days(
    new_days: DataFrame, day_index: AppendOnlyTable
) -> DataFrame:
    """Return each ticker's archived days that are in `new_days` or adjacent to one in sort order."""
    buckets = {partition.bucket for partition in day_index.cells_of(new_days)}
    archived_days = day_index.read(
        partition for partition in day_index.cells() if partition.bucket in buckets
    )
    archived_days = archived_days.join(new_days, "ticker", "left_semi").withColumn(
        "archived", F.lit(True)
    )
    all_days = archived_days.join(
        new_days.withColumn("is_new", F.lit(True)), _DAY, "full"
    )
    neighbor_window = Window.partitionBy("ticker").orderBy("day").rowsBetween(-1, 1)
    flagged_days = all_days.withColumn("near", F.max("is_new").over(neighbor_window))
    return flagged_days.filter("near AND archived").select(_DAY)


def _recompute_jump_flags(flags: DataFrame, quotes: DataFrame) -> DataFrame:
    return flags.join(quotes, _KEY, "left_anti").unionByName(
        feeds.find_ratio_jumps(quotes)
    )

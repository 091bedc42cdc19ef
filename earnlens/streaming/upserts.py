"""Streaming upserts into the valuation table.

The latest row per key wins regardless of arrival order, so all state can be kept in tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnlens.functions.dates import utc_month
from earnlens.operators import upserts
from earnlens.operators.constraints import (
    flag_violations,
    is_storable,
    prepare_for_storage,
)
from earnlens.operators.lookup import Lookup
from earnlens.operators.prices import monthly_prices, scan_prices_for_keys
from earnlens.operators.quotes import extract_symbol_quotes, drop_zero_ratios
from earnlens.operators.selection import MergeRule, keep_last
from earnlens.operators.valuations import with_implied_eps
from earnlens.session import materialize, run_concurrently
from earnlens.settings import LIVE, Run
from earnlens.sources.keyed_table import AppendOnlyTable, KeyedTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import TableLayout
from earnlens.sources.schemas import INPUT_SCHEMAS, VALUATION_COLUMNS, VALUATION_KEY
from earnlens.sources.valuation_table import ValuationTable
from earnlens.streaming.runner import start

_LATEST_VERSIONS_LAYOUT = TableLayout(
    "ticker string, date date, updated_at timestamp, sequence bigint", VALUATION_KEY
)
_QUARANTINE_LAYOUT = TableLayout(
    f"{INPUT_SCHEMAS['staged_rows']}, broken_rules array<string>",
    key=["row_id"],
    time="updated_at",
)


def refresh_stream(
    landing: Landing,
    table: ValuationTable,
    run: Run | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each quote into its month's valuation, priced with the bars available at that point.

    Quotes that have no matching bar or would violate the table's constraints are dropped. `run`
    fixes the price window; by default the window is based on the current time of each batch.
    """
    versions_table = _get_latest_versions_table(table, "snapshot_id")

    def process_batch(responses: DataFrame, _: int) -> None:
        quotes = materialize(
            drop_zero_ratios(extract_symbol_quotes(responses)).withColumn(
                "date", utc_month("fetched_at")
            )
        )
        price_lookup = Lookup(get_prices_for_quotes(quotes, landing, run or Run.now()))
        priced_quotes = price_lookup.join(quotes, ["symbol", "date"]).withColumns(
            {"pe_source": F.lit(LIVE), "updated_at": F.col("fetched_at")}
        )
        valid_df = flag_violations(with_implied_eps(priced_quotes)).filter(
            is_storable()
        )
        valid_df = valid_df.withColumnRenamed("snapshot_id", "sequence")
        _merge_latest_rows(valid_df, table, versions_table, upserts.newest_live_wins)

    return start(
        landing.stream("quote_responses"), table, "refresh", process_batch, interval
    )


def get_prices_for_quotes(quotes: DataFrame, landing: Landing, run: Run) -> DataFrame:
    """Compute monthly prices for only the `symbol` and `date` pairs in `quotes`."""
    symbols = landing.read("symbols").select("ticker", "symbol")
    quote_keys = Lookup(
        quotes.select("symbol", "date").distinct().join(symbols, "symbol")
    )
    prices = monthly_prices(
        scan_prices_for_keys(landing.read("raw_bars"), run, quote_keys)
    )
    return quote_keys.join(prices, VALUATION_KEY, hot_keys=False)


def stream_staged_upserts(
    landing: Landing, table: ValuationTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert staged rows, keeping the latest `updated_at` per key, and quarantine invalid rows."""
    versions_table = _get_latest_versions_table(table, "row_id")

    def process_batch(staged_df: DataFrame, _: int) -> None:
        flagged_df = materialize(flag_violations(staged_df))
        get_quarantine_table(table).insert_new(flagged_df.filter(~is_storable()))
        valid_df = flagged_df.filter(is_storable()).withColumnRenamed(
            "row_id", "sequence"
        )
        _merge_latest_rows(valid_df, table, versions_table, upserts.newest_wins)

    return start(
        landing.stream("staged_rows"), table, "staged", process_batch, interval
    )


def get_quarantine_table(table: ValuationTable) -> AppendOnlyTable:
    """Return the table of rejected streamed rows, stored unmodified with the rules they violate."""
    return AppendOnlyTable(table.spark, f"{table.path}/quarantine", _QUARANTINE_LAYOUT)


def _get_latest_versions_table(
    table: ValuationTable, tiebreak_column: str
) -> KeyedTable:
    """A side table with the same cells as `table`, also after that has been refiled."""
    layout = replace(_LATEST_VERSIONS_LAYOUT, filing=table.layout.filing)
    versions_table = KeyedTable(
        table.spark, f"{table.path}/winners_by_{tiebreak_column}", layout, table.expire
    )
    versions_table.refile(layout.filing)
    return versions_table


def _merge_latest_rows(
    valid_df: DataFrame,
    table: ValuationTable,
    versions_table: KeyedTable,
    merge_rule: MergeRule,
) -> None:
    """Merge each key's latest valid row with `merge_rule`, unless an earlier batch had a newer one.

    `table` has no column for the `sequence` that breaks timestamp ties, so it is tracked in the
    narrow `versions_table`. A replayed batch matches its own stored versions and is applied again.
    """
    version_columns = ["updated_at", "sequence"]
    versioned_df = valid_df.select(*VALUATION_COLUMNS, "sequence")
    latest_df = materialize(
        prepare_for_storage(keep_last(versioned_df, VALUATION_KEY, version_columns))
    )
    if not (affected_partitions := table.cells_of(latest_df)):
        return

    stored_versions = versions_table.read(affected_partitions).select(
        *VALUATION_KEY, F.struct(version_columns).alias("held")
    )
    is_latest = F.isnull("held") | (F.col("held") <= F.struct(version_columns))
    updates = materialize(
        latest_df.join(stored_versions, VALUATION_KEY, "left").filter(is_latest)
    )
    pending_commits = run_concurrently(
        valid_df.sparkSession,
        lambda: versions_table.draft_by_key(updates, cells=affected_partitions),
        lambda: table.draft_by_key(updates, merge_rule, affected_partitions),
    )
    for commit in pending_commits:
        commit.publish()

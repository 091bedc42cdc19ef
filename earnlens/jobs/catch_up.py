"""Execute missed monthly runs in order and persist an audit log for each."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.functions.dates import is_month_start, month_number
from earnlens.jobs import refresh
from earnlens.jobs.inputs import RunInputs, require_prices
from earnlens.operators.constraints import prepare_for_storage
from earnlens.operators.coverage import TAIL_ROWS
from earnlens.operators.prices import in_window
from earnlens.operators.valuations import enrich_with_ratio, finalize_valuations
from earnlens.session import in_advance, materialize, run_concurrently
from earnlens.settings import Run
from earnlens.sources.landing import Landing, empty_dataframe
from earnlens.sources.schemas import DECIMAL_COLUMNS, VALUATION_KEY
from earnlens.sources.scratch import kept_in_columns
from earnlens.sources.valuation_table import ValuationTable

# The refresh is due on the first of every month at this hour, UTC.
DUE_HOUR_UTC = 6

_WATERMARK_KEY = "scheduled_through"
_RUN_LOG_SCHEMA = (
    "run_ts timestamp, ticker string, status string, inserted bigint, replaced bigint, "
    "ratios_erased bigint, table_rows bigint"
)
_LIVE_RATIO_SCHEMA = "ticker string, date date, pe_ratio double, pe_source string"
_NUMERIC_COLUMNS = [*DECIMAL_COLUMNS, "volume"]

# Sets of months are encoded as bitmaps, with one bigint per span of this many months.
_SPAN_MONTHS = 64


def get_due_runs(first_month: date, current_run: Run) -> list[Run]:
    """Return monthly runs due from `first_month` to `current_run`, with its years and tickers."""
    months = range(
        first_month.year * 12 + first_month.month - 1,
        current_run.day.year * 12 + current_run.day.month,
    )
    run_times = (
        datetime(n // 12, n % 12 + 1, 1, DUE_HOUR_UTC, tzinfo=timezone.utc)
        for n in months
    )
    return [
        replace(current_run, time=run_time)
        for run_time in run_times
        if run_time <= current_run.time
    ]


def catch_up(
    landing: Landing,
    table: ValuationTable,
    first_month: date,
    current_run: Run,
    preserve_known: bool = False,
) -> None:
    """Execute the runs from `get_due_runs` that are after the table's watermark, oldest first.

    Each run publishes its log first, then commits its rows together with the new watermark. If it
    is interrupted between the two, the retry starts from the same rows and writes the same log.
    Each run also writes the standard refresh reports.
    """
    watermark = _get_watermark(table)
    runs = [
        run
        for run in get_due_runs(first_month, current_run)
        if not watermark or run.time > watermark
    ]
    if not runs:
        return
    # All runs share the same prices and history, so compute valuations once for all their windows.
    inputs = RunInputs(
        landing,
        replace(current_run, years=current_run.day.year - runs[0].first_month.year + 1),
    )
    with (
        kept_in_columns(_partition_by_ticker(inputs.history())) as history,
        kept_in_columns(
            _build_historical_rows(inputs.prices(), history, current_run)
        ) as recorded,
        kept_in_columns(_select_recent_months(recorded, runs)) as recent,
        in_advance(
            table.spark,
            (
                partial(_build_and_validate_run, inputs, history, recorded, recent, run)
                for run in runs
            ),
        ) as validation_results,
    ):
        fallback_df = materialize(inputs.fallback_tickers())
        for run, checked in zip(runs, validation_results):
            *_, pending_commit = run_concurrently(
                table.spark,
                partial(refresh.report, table, run, fallback_df, checked),
                partial(_publish_log, table, run, checked, preserve_known),
                partial(refresh.draft, table, checked, preserve_known),
            )
            pending_commit.publish({_WATERMARK_KEY: run.time.isoformat()})


def read_run_log(table: ValuationTable) -> DataFrame:
    """Read inserted, replaced, erased-ratio and total row counts per completed run and ticker."""
    reports = table.reports("catch_up")
    watermark = _get_watermark(table)
    run_times = [
        run_time
        for run_time in reports.run_times()
        if watermark and run_time <= watermark
    ]
    log_paths = (reports.of_run(run_time).path("log") for run_time in run_times)
    return table.spark.read.schema(_RUN_LOG_SCHEMA).parquet(*log_paths)


def _get_watermark(table: ValuationTable) -> datetime | None:
    watermark_iso = table.notes().get(_WATERMARK_KEY)
    return datetime.fromisoformat(watermark_iso) if watermark_iso else None


def _partition_by_ticker(series: DataFrame, *leading_sort_cols: Column) -> DataFrame:
    """Cluster rows by ticker so that later per-ticker work shuffles only partial aggregates."""
    return series.hint("rebalance", "ticker").sortWithinPartitions(
        *leading_sort_cols, *VALUATION_KEY
    )


def _build_historical_rows(
    prices_df: DataFrame, history: DataFrame, current_run: Run
) -> DataFrame:
    """Build storage-ready monthly rows without live ratios, with unrounded values in `as_built`."""
    # Force a sort-merge join: history compresses so well that Spark would try to broadcast it.
    enriched_df = enrich_with_ratio(prices_df, history.hint("merge"))
    valuations_df = finalize_valuations(
        enriched_df,
        empty_dataframe(prices_df.sparkSession, _LIVE_RATIO_SCHEMA),
        current_run.time,
    )
    # Sort null ratios together so that the missing-ratio report can skip the other Parquet pages.
    clustered_df = _partition_by_ticker(valuations_df, F.isnull("pe_ratio")).withColumn(
        "as_built", F.struct(*_NUMERIC_COLUMNS)
    )
    return prepare_for_storage(clustered_df).drop("updated_at")


def _restore_unrounded_values(recorded: DataFrame) -> DataFrame:
    unrounded_cols = {name: F.col("as_built")[name] for name in _NUMERIC_COLUMNS}
    return recorded.withColumns(unrounded_cols).drop("as_built", "broken_rules")


def _select_recent_months(recorded: DataFrame, runs: list[Run]) -> DataFrame:
    """Select enough recent months per ticker to cover every run's current month and latest rows."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    ranked_df = (
        _restore_unrounded_values(recorded)
        .filter(F.col("date") <= runs[-1].month)
        .withColumn("age", recency_rank)
    )
    return ranked_df.filter(F.col("age") < TAIL_ROWS + len(runs)).drop("age")


def _build_and_validate_run(
    inputs: RunInputs,
    history: DataFrame,
    recorded: DataFrame,
    recent: DataFrame,
    run: Run,
) -> refresh.Checked:
    """Build and validate one run's rows. Only its current month differs from `recorded`."""
    is_current = F.col("date") == run.month
    audit_cols = {"updated_at": F.lit(run.time)}
    window_df = require_prices(recorded.filter(in_window(run)), run)
    prior_df = window_df.filter(~is_current).withColumns(audit_cols)
    recent = recent.filter(in_window(run)).withColumns(audit_cols)

    live_df = materialize(RunInputs(inputs.landing, run).live())
    current_df = materialize(
        finalize_valuations(recent.filter(is_current), live_df, run.time)
    )
    unrounded_df = current_df.unionByName(_restore_unrounded_values(prior_df))
    prepared_df = prepare_for_storage(current_df).unionByName(prior_df.drop("as_built"))
    checked = refresh.check(
        run, refresh.Sources(inputs, history, live_df), unrounded_df, prepared_df
    )
    return checked._replace(recent=current_df.unionByName(recent.filter(~is_current)))


def _publish_log(
    table: ValuationTable, run: Run, checked: refresh.Checked, preserve_known: bool
) -> None:
    entries_df = _build_log_entries(
        table.read_range(run.tickers), checked, preserve_known
    )
    log_df = entries_df.select(F.lit(run.time).alias("run_ts"), "*")
    table.reports("catch_up").of_run(run.time).publish({"log": log_df})


def _build_log_entries(
    stored_df: DataFrame, checked: refresh.Checked, preserve_known: bool
) -> DataFrame:
    """Compute upsert metrics for the accepted rows, for each ticker with prices in the run."""
    # Incoming rows are dated the first of the month, so stored rows on other days are never replaced.
    month_index = month_number("date")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(month_index, _SPAN_MONTHS)
    )
    month_bit = F.when(is_month_start("date"), bit).otherwise(0)
    group_cols = "ticker", F.floor(month_index / _SPAN_MONTHS).alias("span")
    erases_ratio = F.isnull("pe_ratio") & F.lit(not preserve_known)
    dfs = [
        checked.verdict.accepted.select(
            *group_cols, month_bit.alias("sent"), erases_ratio.alias("erasing")
        ),
        checked.tally.filter("status = 'refused'").select(
            "ticker", F.lit(True).alias("refused")
        ),
        stored_df.select(
            *group_cols, month_bit.alias("held"), F.isnotnull("pe_ratio").alias("known")
        ),
    ]
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    # Unlike date arrays, bitmaps are fixed-width, so Spark uses hash aggregation and avoids a sort.
    def month_bitmap(col_name: str, condition: Column | bool = True) -> Column:
        return F.zeroifnull(F.bit_or(F.when(F.lit(condition), F.col(col_name))))

    erased_bitmap = month_bitmap("sent", F.col("erasing")).bitwiseAND(
        month_bitmap("held", F.col("known"))
    )
    span_counts_df = combined_df.groupBy("ticker", "span").agg(
        *(
            F.count(col_name).alias(f"{col_name}_rows")
            for col_name in ("sent", "refused", "held")
        ),
        F.bit_count(month_bitmap("sent").bitwiseAND(month_bitmap("held"))).alias(
            "replaced_rows"
        ),
        F.bit_count(erased_bitmap).alias("erased_rows"),
    )
    accepted_count = F.sum("sent_rows")
    replaced_count = F.sum("replaced_rows")
    ticker_counts_df = span_counts_df.groupBy("ticker").agg(
        F.when(accepted_count > 0, "written")
        .when(F.sum("refused_rows") > 0, "refused")
        .alias("status"),
        (accepted_count - replaced_count).alias("inserted"),
        replaced_count.alias("replaced"),
        F.sum("erased_rows").alias("ratios_erased"),
        (F.sum("held_rows") + accepted_count - replaced_count).alias("table_rows"),
    )
    return ticker_counts_df.filter(F.isnotnull("status"))

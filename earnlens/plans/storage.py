"""Queries that run a batch job against a new table and return its output."""

from __future__ import annotations

from calendar import monthrange
from contextlib import suppress
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.jobs import catch_up, refresh, repair, seed, updates
from earnlens.operators import upserts
from earnlens.session import materialize, new_scratch_path
from earnlens.settings import DEFAULT_RUN, DEFAULT_TICKER, Run
from earnlens.sources import exports
from earnlens.sources.landing import Inputs, Landing
from earnlens.sources.layout import Filing
from earnlens.sources.schemas import VALUATION_KEY
from earnlens.sources.valuation_table import ValuationTable, create_valuation_table

# No date exceeds latest.date, so >= acts as =. Using date as a join key would reshuffle both views.
_LATEST_YOY_CHANGE_SQL = """
SELECT :phase AS phase, ticker, yoy.date, latest.close AS price, latest.pe_ratio AS pe_current,
    yoy.pe_1y_ago, yoy.pe_change_pct, latest.pe_source
FROM IDENTIFIER(:latest) AS latest JOIN IDENTIFIER(:yoy) AS yoy USING (ticker)
WHERE yoy.date >= latest.date
"""

# Returns each table row exactly once, if and only if both views are consistent with it.
_CONSISTENT_ROWS_SQL = """
SELECT :phase AS phase, stored.*
FROM IDENTIFIER(:name) AS stored
JOIN IDENTIFIER(:yoy) AS yoy ON yoy.ticker = stored.ticker AND yoy.date = stored.date
JOIN IDENTIFIER(:latest) AS latest ON latest.ticker = stored.ticker
WHERE (yoy.price, yoy.pe_current) = (stored.close, stored.pe_ratio)
    AND (latest.date > stored.date OR struct(latest.*) = struct(stored.*))
"""


def create_working_copy(landing: Landing, filing: Filing = Filing()) -> ValuationTable:
    """Create a scratch valuation table from the landed `stored_valuations` snapshot."""
    table = ValuationTable(
        landing.spark, new_scratch_path(landing.spark, "valuations"), filing
    )
    table.rewrite([], lambda _: landing.read("stored_valuations"))
    return table


def monthly_refresh(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the valuation table after a refresh from provider bars, history and live quotes."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing)
    refresh.refresh(landing, table, run)
    return table.read()


def refresh_run_report(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run a refresh and return its per-ticker report of data loaded, sources and rows written."""
    landing = Landing.at(spark, folder)
    return refresh.refresh(landing, create_working_copy(landing), run).read("run")


def refresh_change_set(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Dry-run a refresh and return what it would insert, fill, update or erase."""
    landing = Landing.at(spark, folder)
    return refresh.dry_run(landing, landing.read("stored_valuations"), run)


def backfill_from_ticks(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Backfill a new valuation table from trades aggregated by month and return its rows."""
    table = ValuationTable(spark, new_scratch_path(spark, "valuations"))
    refresh.backfill(Landing.at(spark, folder), table, run)
    return table.read()


def scheduled_catch_up(
    spark: SparkSession,
    folder: Inputs,
    run: Run = DEFAULT_RUN,
    since: date = date(2025, 3, 1),
) -> DataFrame:
    """Execute every monthly run due from the month `since` onward and return the run log."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing)
    catch_up.catch_up(landing, table, since, run)
    return catch_up.read_run_log(table)


def upsert_valuations(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert all staged batches that satisfy the constraints and return the valuation table."""
    return _read_after_upsert(Landing.at(spark, folder), run, preserve_known=False)


def upsert_preserve_known(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the staged batches without overwriting a known P/E with null; return the table."""
    return _read_after_upsert(Landing.at(spark, folder), run, preserve_known=True)


def guarded_inserts(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Insert batches with no key conflicts or constraint violations; return the catalog table."""
    landing = Landing.at(spark, folder)
    table_name, table = _create_published_copy(landing)
    updates.insert_valuations(landing.read_as_sent("staged_rows"), table, run.time)
    return spark.table(table_name)


def repair_legacy_rows(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Repair legacy rows to conform to the current rules and return the valuation table."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing)
    repair.repair_legacy_rows(landing, table, run)
    return table.read()


def upsert_batch_log(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report each staged batch's would-be inserts and updates, and how many are not superseded."""
    landing = Landing.at(spark, folder)
    validation_result = updates.validate_batches(
        landing.read_as_sent("staged_rows"), run.time
    )
    return upserts.batch_log(landing.read("stored_valuations"), validation_result)


def valuation_revision_history(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the row versions that staged batches overwrite, with each one's valid batch range."""
    landing = Landing.at(spark, folder)
    staged_df = landing.read_as_sent("staged_rows")
    stored_df = landing.read("stored_valuations")
    path = new_scratch_path(spark, "revisions")
    return updates.record_revisions(staged_df, stored_df, path, run.time).read()


def apply_published_eps(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Replace implied EPS with published EPS, recompute P/E and return the valuation table."""
    landing = Landing.at(spark, folder)
    table = create_working_copy(landing)
    updates.apply_published_eps(landing.read("published_eps"), table)
    return table.read()


def views_after_upsert(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Query the latest and year-over-year views before and after upserting the staged batches."""
    landing = Landing.at(spark, folder)
    table_name, table = _create_published_copy(landing)
    view_names = {"latest": f"{table_name}_latest", "yoy": f"{table_name}_yoy"}
    before_df = materialize(
        spark.sql(_LATEST_YOY_CHANGE_SQL, view_names | {"phase": "before"})
    )
    updates.upsert_valuations(
        landing.read_as_sent("staged_rows"), table, run_time=run.time
    )
    return before_df.unionByName(
        spark.sql(_LATEST_YOY_CHANGE_SQL, view_names | {"phase": "after"})
    )


def reads_during_upsert(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Query unaffected keys while an upsert is interrupted, then all keys after it is resumed."""
    landing = Landing.at(spark, folder)
    table_name, table = _create_published_copy(landing)
    identifiers = {
        "name": table_name,
        "latest": f"{table_name}_latest",
        "yoy": f"{table_name}_yoy",
    }
    staged_df = landing.read_as_sent("staged_rows")

    def interrupt_upsert(_: DataFrame) -> None:
        raise InterruptedError("stopped with the new files in the table's folder")

    with suppress(InterruptedError):
        updates.upsert_valuations(
            staged_df, table, run_time=run.time, audit=interrupt_upsert
        )
    upsert_keys_df = (
        updates.validate_batches(staged_df, run.time)
        .accepted.select(VALUATION_KEY)
        .distinct()
    )
    interrupted_df = spark.sql(_CONSISTENT_ROWS_SQL, identifiers | {"phase": "stopped"})
    interrupted_df = materialize(
        interrupted_df.join(upsert_keys_df, VALUATION_KEY, "left_anti")
    )
    updates.upsert_valuations(staged_df, table, run_time=run.time)
    return spark.sql(
        _CONSISTENT_ROWS_SQL, identifiers | {"phase": "resumed"}
    ).unionByName(interrupted_df)


def valuation_range_reads(
    spark: SparkSession,
    folder: Inputs,
    run: Run = DEFAULT_RUN,
    month: date = date(2024, 2, 1),
) -> DataFrame:
    """Union four typical reads by ticker and date range, each using partition pruning."""
    table = create_working_copy(Landing.at(spark, folder))
    month_end = month.replace(day=monthrange(month.year, month.month)[1])
    reads = {
        "ticker_history": table.read_range(DEFAULT_TICKER),
        "trailing_year": table.read_range(first=run.years_before(1), last=run.day),
        "ticker_two_years": table.read_range(
            DEFAULT_TICKER, run.years_before(2), run.day
        ),
        "one_month": table.read_range(first=month.replace(day=1), last=month_end),
    }
    labelled_dfs = (
        df.select(F.lit(name).alias("read_name"), "*") for name, df in reads.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def documented_sql_views(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Query the SQL views for the latest row and each ticker's recent year-over-year changes."""
    table_name, _ = _create_published_copy(Landing.at(spark, folder))
    latest_df = spark.sql(f"SELECT 'latest' AS view_kind, * FROM {table_name}_newest")
    recent_yoy_df = spark.sql(
        "SELECT 'recent_yoy' AS view_kind, date, ticker, price AS close, pe_current AS pe_ratio, "
        f"pe_1y_ago, pe_change_pct FROM {table_name}_recent_yoy"
    )
    return latest_df.unionByName(recent_yoy_df, allowMissingColumns=True)


def export_json_batches(spark: SparkSession, folder: Inputs) -> DataFrame:
    """Export the stored valuations as JSON batches of at most 500 records and read them back."""
    path = new_scratch_path(spark, "json-export")
    stored_df = Landing.at(spark, folder).read("stored_valuations", costly=True)
    exports.export_json_batches(stored_df, path)
    return exports.read_json_batches(spark, path)


def roll_quotes_into_seed(
    spark: SparkSession, folder: Inputs, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extend the history with completed months' last quotes, export it as CSV and read it back."""
    path = new_scratch_path(spark, "seed-export")
    seed.roll_quotes_into_seed(Landing.at(spark, folder), path, run)
    return exports.read_seed_csv(spark, path)


def _create_published_copy(landing: Landing) -> tuple[str, ValuationTable]:
    table_name = f"valuations_{uuid4().hex}"
    return table_name, create_valuation_table(
        landing.spark, table_name, create_working_copy(landing).path
    )


def _read_after_upsert(landing: Landing, run: Run, preserve_known: bool) -> DataFrame:
    table = create_working_copy(landing)
    updates.upsert_valuations(
        landing.read_as_sent("staged_rows"), table, preserve_known, run.time
    )
    return table.read()

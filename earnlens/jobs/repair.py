"""Repair legacy rows to meet the current rules, including rows outside the refresh window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnlens.functions.dates import month_start
from earnlens.functions.numbers import earnings_per_share
from earnlens.jobs.inputs import RunInputs
from earnlens.session import materialize
from earnlens.settings import SCALED, UNAVAILABLE, Run
from earnlens.sources.keyed_table import AppendOnlyTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import TableLayout
from earnlens.sources.schemas import (
    VALUATION_COLUMNS,
    VALUATION_KEY,
    VALUATION_SCHEMA,
    VALUATION_TYPES,
)
from earnlens.sources.valuation_table import ValuationTable

_ORIGINALS_LAYOUT = TableLayout(VALUATION_SCHEMA, [*VALUATION_KEY, "updated_at"])


def repair_legacy_rows(landing: Landing, table: ValuationTable, run: Run) -> None:
    """Repair the full history of the run's tickers. The repair is idempotent.

    Rows are deduplicated to the earliest per ticker and month, and dated the first of the month.
    Scaled ratios are replaced with the historical ratio, or null if there is none. Missing EPS is
    derived from the ratio, and a missing `pe_source` becomes `unavailable`. Updated rows get the
    run time, and every updated or deleted row is first archived (see `get_originals_archive`).
    """
    history_df = RunInputs(landing, run).history()
    changes_df = materialize(_compute_repairs(run.restrict(table.read()), history_df))
    before_df = changes_df.select("before.*")
    after_df = changes_df.filter(F.isnotnull("after")).select("after.*")
    after_df = after_df.withColumn("updated_at", F.lit(run.time))
    get_originals_archive(table).insert_new(before_df)
    table.merge(
        before_df,
        lambda target_df, deletes_df: target_df.join(
            deletes_df, VALUATION_KEY, "anti"
        ).unionByName(after_df),
    )


def get_originals_archive(table: ValuationTable) -> AppendOnlyTable:
    """Return the archive of original rows that a repair updated or deleted in `table`."""
    return AppendOnlyTable(table.spark, f"{table.path}/originals", _ORIGINALS_LAYOUT)


def _compute_repairs(stored_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return `before` and `after` structs for each row to repair. `after` is null for deletes."""
    month_window = Window.partitionBy(VALUATION_KEY)
    normalized_df = (
        stored_df.withColumn("before", F.struct(VALUATION_COLUMNS))
        .withColumn("date", month_start("date"))
        .withColumn(
            "stays", F.col("before.date") == F.min("before.date").over(month_window)
        )
    )
    ratio = F.col("pe_ratio").try_cast(VALUATION_TYPES["pe_ratio"])
    valid_ratio = F.when(
        ratio.isNotNull(), F.struct(ratio.alias("pe_ratio"), "pe_source")
    )
    historical_ratios_df = history_df.select(
        *VALUATION_KEY, valid_ratio.alias("recorded")
    )

    is_scaled = F.col("before.pe_source") == SCALED
    corrected_cols = {
        name: F.when(is_scaled, F.col("recorded")[name]).otherwise(F.col(name))
        for name in ("pe_ratio", "pe_source")
    }
    implied_eps = earnings_per_share(F.col("close"), F.col("pe_ratio"))
    eps = F.when(
        is_scaled | F.isnull("eps_ttm"),
        implied_eps.try_cast(VALUATION_TYPES["eps_ttm"]),
    )
    repaired_df = (
        normalized_df.join(historical_ratios_df, VALUATION_KEY, "left")
        .withColumns(corrected_cols)
        .withColumn("eps_ttm", eps.otherwise(F.col("eps_ttm")))
        .fillna({"pe_source": UNAVAILABLE})
    )
    after = F.when(F.col("stays"), F.struct(VALUATION_COLUMNS)).alias("after")
    return repaired_df.select("before", after).filter("before IS DISTINCT FROM after")

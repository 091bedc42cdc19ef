"""One-time setup of the valuation table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earnlens.sources.layout import Filing
from earnlens.sources.valuation_table import ValuationTable, create_valuation_table


def migrate(
    spark: SparkSession,
    name: str,
    path: str,
    existing_dfs: Iterable[DataFrame] = (),
    run_time: datetime | None = None,
    filing: Filing = Filing(),
) -> ValuationTable:
    """Create the table and its views if they do not exist, and load `existing_dfs` into it.

    A DataFrame may omit the ticker or update timestamp column, in which case the default is used.
    The setup is idempotent: rerunning it does not fail, lose rows or create duplicates.
    """
    table = create_valuation_table(spark, name, path, filing)
    for df in existing_dfs:
        table.load(df, run_time)
    return table

"""Per-key deduplication, top-N and upserts. Map-side reduction shrinks hot keys before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a key's existing and incoming values to the merged ones. Each is a struct, or null for no row.
MergeRule = Callable[[Column, Column], Column]


def sent_wins(held: Column, sent: Column) -> Column:
    """Upsert the incoming row, overwriting every existing column, even with nulls."""
    return F.coalesce(sent, held)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row by `order_by`. Only exact duplicates may tie."""
    grouped = df.groupBy(*keys)
    value_columns = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # Separate fixed-width buffers allow hash aggregation; a struct forces sort aggregation.
        latest = grouped.agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_columns)
        )
    else:
        latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
            "winner"
        )
        latest = grouped.agg(latest_row).select(*keys, "winner.*")
    return latest.select(df.columns)


def latest_n_rows(
    df: DataFrame, count: int, by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest `count` rows per group, or overall if `by` is empty.

    `position` is 1 for the latest row. Ties on date are broken by ticker.
    """
    order = [F.desc("date"), F.asc("ticker")]
    if not by:
        df = df.orderBy(order).limit(count)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(order))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `updates` plus the unmatched rows of `target`. Keys must be unique."""
    unmatched = target.join(updates.select(*keys), list(keys), "left_anti")
    return unmatched.select(target.columns).unionByName(updates.select(target.columns))

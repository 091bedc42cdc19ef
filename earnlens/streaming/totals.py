"""Running totals that count each input row exactly once, however late a duplicate arrives.

Without a watermark, Spark's streaming deduplication would keep every ID in executor state
indefinitely. Seen IDs are instead stored in a Parquet table sorted by day, and each batch reads
only the days that it contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.session import materialize
from earnlens.sources.keyed_table import AppendOnlyTable, KeyedTable
from earnlens.sources.layout import Partition, Filing, Grain, TableLayout

_SEEN_IDS_LAYOUT = TableLayout(
    "day date, id bigint", ["day", "id"], "day", Filing(Grain.MONTH, buckets=1)
)
_COUNTED_BATCH_KEY = "counted_batch"


def update_totals_idempotently(
    batch_df: DataFrame,
    batch_id: int,
    table: KeyedTable,
    *,
    id_column: str,
    day: Column,
    summarise: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the rows of `batch_df` with previously unseen IDs to the totals in `table`.

    Rows that share an ID must be identical. `summarise` aggregates rows into partial totals, and
    `combine` merges partial totals with the same key.

    The totals are committed before the seen IDs, with the batch ID in the commit metadata. If the
    batch is replayed after a failure between the two writes, that metadata prevents double counting.
    """
    seen_ids_table = AppendOnlyTable(
        table.spark, f"{table.path}/counted_ids", _SEEN_IDS_LAYOUT
    )
    new_rows = materialize(batch_df.distinct()).withColumns(
        {"day": day, "id": F.col(id_column)}
    )
    if seen_ids_table.folder.exists():
        new_rows = new_rows.join(
            _read_seen_ids_for_batch_days(new_rows, seen_ids_table), "id", "left_anti"
        )
    if table.notes().get(_COUNTED_BATCH_KEY) != batch_id:
        table.merge(
            materialize(summarise(new_rows)),
            lambda existing, incoming: combine(
                existing.select(incoming.columns).union(incoming)
            ),
            notes={_COUNTED_BATCH_KEY: batch_id},
        )
    seen_ids_table.append(new_rows)


def _read_seen_ids_for_batch_days(
    batch_df: DataFrame, seen_ids_table: AppendOnlyTable
) -> DataFrame:
    days = (
        batch_df.select("day", *seen_ids_table.layout.cell_columns().values())
        .distinct()
        .collect()
    )
    seen_ids = seen_ids_table.read(
        {Partition(*partition_values) for _, *partition_values in days}
    )
    return seen_ids.filter(F.col("day").isin([row.day for row in days])).select("id")

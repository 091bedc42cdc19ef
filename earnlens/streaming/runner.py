"""Helper for starting a streaming query that writes to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from earnlens.sources.keyed_table import KeyedTable


def start(
    stream: DataFrame,
    table: KeyedTable,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to `process_batch`.

    Spark can replay the last batch after a restart, so `process_batch` must be idempotent. The
    checkpoint is stored in the table's directory, so the two cannot be mismatched. Without a
    trigger `interval`, such as "5 minutes", the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )

"""Ordered window calculations over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.session import materialize


def with_ordered_analytics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Column | None = None,
    following: Column | None = None,
    sum_before: Column | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Add a lag, lead or running sum per key, each in a column named after its argument.

    `previous` and `following` give the expression's value on the adjacent rows, and
    `sum_before` its sum over all preceding rows. Keys must not be null, and `order_by` must be
    unique within a key.

    A plain window would sort each key in one task. Instead, rows are range-partitioned by key and
    order, the window runs per partition, and keys that span partitions get carry-over values from
    their other partitions. Pass `hot_keys=False` if every key fits in one task. Range partitioning
    is then skipped, and consecutive calls share one shuffle and one sort.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        new_columns = {}
        if previous is not None:
            new_columns["previous"] = F.lag(previous).over(key_window)
        if following is not None:
            new_columns["following"] = F.lead(following).over(key_window)
        if sum_before is not None:
            new_columns["sum_before"] = F.zeroifnull(
                F.sum(sum_before).over(key_window.rowsBetween(*preceding_frame))
            )
        return df.withColumns(new_columns)

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(partitioned)
    segment_keys = [*keys, "_range"]
    sort_key = F.struct(*order_by)
    within_segment = Window.partitionBy(segment_keys).orderBy(*order_by)
    across_segments = Window.partitionBy(*keys).orderBy("_range")

    carry_columns, new_columns = {}, {}
    if previous is not None:
        carry_columns["_previous"] = F.lag(F.max_by(previous, sort_key)).over(
            across_segments
        )
        neighbour = F.lag(F.struct(previous.alias("value"))).over(within_segment)
        new_columns["previous"] = F.coalesce(
            neighbour, F.struct(F.col("_previous").alias("value"))
        ).value
    if following is not None:
        carry_columns["_next"] = F.lead(F.min_by(following, sort_key)).over(
            across_segments
        )
        neighbour = F.lead(F.struct(following.alias("value"))).over(within_segment)
        new_columns["following"] = F.coalesce(
            neighbour, F.struct(F.col("_next").alias("value"))
        ).value
    if sum_before is not None:
        carry_columns["_sum"] = F.sum(F.sum(sum_before)).over(
            across_segments.rowsBetween(*preceding_frame)
        )
        local_sum = F.sum(sum_before).over(within_segment.rowsBetween(*preceding_frame))
        new_columns["sum_before"] = F.zeroifnull(local_sum) + F.zeroifnull("_sum")

    boundaries = partitioned.groupBy(segment_keys).agg(
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_pieces"),
        *(value.alias(name) for name, value in carry_columns.items()),
    )
    # Only a partition's first and last key can be split, so at most two rows each are broadcast.
    boundaries = F.broadcast(boundaries.filter("_pieces > 1").drop("_pieces"))
    return (
        partitioned.join(boundaries, segment_keys, "left")
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )

"""Skew-tolerant pairwise comparison of the rows within each hash bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.batches import rebatch_by_group
from earnlens.operators.lookup import Lookup

TILE_KEYS = ("bucket", "low_part", "high_part")

_BATCH_BYTES = 2**22


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    rows_per_part: int,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles. `df` must have `bucket` and `node` columns.

    A bucket with more than `rows_per_part` rows is salted into parts of about that size, and each
    pair of parts forms a tile that can run in any task. Rows arrive sorted by `TILE_KEYS`, `part`
    and `node`. Each pair of rows in a bucket is compared exactly once, provided `compare` takes all
    pairs in a diagonal tile (`low_part == high_part`) and only cross-part pairs in the others.
    """
    skewed_buckets = df.groupBy("bucket").count().filter(F.col("count") > rows_per_part)
    num_parts = F.coalesce(F.ceil(F.col("count") / rows_per_part), F.lit(1)).cast("int")
    salted = (
        Lookup(skewed_buckets)
        .join(df, "bucket", "left")
        .select(
            *df.columns,
            F.pmod(F.hash("node"), num_parts).alias("part"),
            F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("other"),
        )
    )
    tiled = salted.withColumns(
        {"low_part": F.least("part", "other"), "high_part": F.greatest("part", "other")}
    ).drop("other")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(compare, rebatch_by_group(batches, TILE_KEYS, _BATCH_BYTES))

    ordered = tiled.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "part", "node"
    )
    return ordered.mapInArrow(compare_partition, schema)

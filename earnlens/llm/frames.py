"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import sizes_to_offsets
from earnlens.session import materialize

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def utf8_bytes(text_col: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def valid_utf8_bytes(text_col: str) -> Column:
    """Like `utf8_bytes`, but substitute the replacement character for invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit(""))).cast("binary")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns of `df`, quoted so that names containing dots or backticks resolve."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id: the one whose JSON form sorts first.

    The check for duplicates shuffles only the ids.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    id_counts_df = df.groupBy(F.col(id_col).alias("id")).count()
    if id_counts_df.filter("count > 1 OR id IS NULL").isEmpty():
        return non_null_df
    log.warning(
        "%s is null or repeated in some rows; going on with one row per id", id_col
    )
    packed_df = non_null_df.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    return (
        packed_df.groupBy("id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` to the shared directory and let Spark delete its upstream shuffle files.

    These can be as large as the corpus, and would otherwise remain until a garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created, so create a new one.
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based global row number in `order_by` order, and the row count.

    Each range partition is sorted and numbered independently, then offset by the total size of the
    preceding partitions. Only one number per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = checkpoint(
        sorted_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    ).withColumn("range", F.shiftright("serial", _ROW_BITS))

    sizes = numbered_df.groupBy("range").count().toArrow().sort_by("range")
    partition_ids = sizes["range"].to_numpy()
    offsets = sizes_to_offsets(sizes["count"].to_numpy())
    shifts = pa.table(
        {"range": partition_ids, "shift": offsets[:-1] - (partition_ids << _ROW_BITS)}
    )
    joined_df = numbered_df.join(
        F.broadcast(df.sparkSession.createDataFrame(shifts)), "range"
    )
    return joined_df.select(
        "row.*", (F.col("serial") + F.col("shift")).alias(output_col)
    ), int(offsets[-1])

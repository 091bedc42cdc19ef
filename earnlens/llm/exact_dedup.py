"""Sort-based exact deduplication. Runs entirely in Spark SQL, with no Python UDFs.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. Hashes are used only for
partitioning and salting, never to decide that two texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.llm.frames import checkpoint, deduplicate_by_id

Normalizer = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

# The range key is a prefix of this many bytes, plus a hash of the full text to separate texts with
# the same prefix. This keeps the sampled boundaries small regardless of text length.
_SPLITTER_BYTES = 24
# A text with more copies than (rows per partition / this value) is salted into groups of that size.
_SALTS_PER_PARTITION = 4


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Among documents whose texts are equal after `normalize`, the one with the smallest or largest
    id is kept, according to `keep`. Null and empty texts form one group, and long texts are
    compared in full. Duplicate ids count once, rows with a null id are dropped, and all other
    columns are ignored regardless of their names. Empty input returns no rows.
    """
    content = _dedup_key(text_col, normalize)
    salted_df = _with_salt(
        deduplicate_by_id(documents, id_col).select(id_col, text_col), id_col, content
    )
    is_salted_leader = F.col("piece").isNotNull() & (F.col("id") == F.col("leader"))
    grouped_df = checkpoint(
        _sort_and_group_duplicates(salted_df, content, keep).select(
            "id",
            "leader",
            "run_size",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_salted_leader, F.col("row")).alias("row"),
        )
    )

    # Merge the salted groups by sorting their leaders again. There are at most eight per partition.
    leaders_df = grouped_df.filter(F.col("row").isNotNull()).select(
        "id", "row", F.col("run_size").alias("copies"), F.lit(0).alias("piece")
    )
    merged_df = _sort_and_group_duplicates(leaders_df, content, keep).select(
        "id", "leader", "run_size"
    )
    merged_df = F.broadcast(merged_df.toDF("leader", "overall_leader", "overall_size"))

    keep_id = F.coalesce("overall_leader", "leader")
    return grouped_df.join(merged_df, "leader", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("overall_size", "run_size").alias("group_size"),
        (F.col("id") == keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all columns unchanged.

    Full rows go through the sort, which avoids another shuffle to join them back to the result.
    """
    content = _dedup_key(text_col, normalize)
    salted_df = _with_salt(deduplicate_by_id(documents, id_col), id_col, content)

    def select_leaders(df: DataFrame) -> DataFrame:
        return (
            _sort_and_group_duplicates(df, content, keep)
            .filter("id = leader")
            .select(salted_df.columns)
        )

    candidates_df = salted_df.filter("piece IS NULL").union(
        select_leaders(salted_df.filter("piece IS NOT NULL"))
    )
    return select_leaders(candidates_df.withColumn("piece", F.lit(0))).select("row.*")


def _dedup_key(text_col: str, normalize: Normalizer | None) -> Column:
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    return (normalize(text) if normalize else text).cast("binary")


def _with_salt(documents: DataFrame, id_col: str, content: Column) -> DataFrame:
    """Pack each document into a `row` struct and add a salt (`piece`) to spread out skewed texts."""
    packed_df = documents.select(F.col(id_col), F.struct("*"), F.lit(1)).toDF(
        "id", "row", "copies"
    )
    num_partitions = int(
        packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = packed_df.count() // (_SALTS_PER_PARTITION * num_partitions) + 2
    counts_df = packed_df.groupBy(F.xxhash64(content).alias("frequent")).count()
    # Safe to broadcast: fewer than `_SALTS_PER_PARTITION` texts per partition can be this frequent.
    hot_keys_df = F.broadcast(counts_df.filter(F.col("count") > rows_per_salt))
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / rows_per_salt))
    joined_df = packed_df.join(
        hot_keys_df, F.xxhash64(content) == F.col("frequent"), "left"
    )
    return joined_df.select(*packed_df.columns, salt.alias("piece"))


def _sort_and_group_duplicates(
    df: DataFrame, content: Column, keep: KeepPolicy
) -> DataFrame:
    """Sort by `content` and add each duplicate group's `leader` (the id to keep) and `run_size`."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    range_keys = {
        "opening": F.substring(content, 1, _SPLITTER_BYTES),
        "hash": F.xxhash64(content),
    }
    partition_cols = [*range_keys, "piece"]
    id_order = F.asc("id") if keep == "smallest" else F.desc("id")
    # Both windows reuse the range partitioning and share one sort, so the texts are shuffled once.
    ordered_window = Window.partitionBy(*partition_cols).orderBy("content", id_order)
    group_window = (
        Window.partitionBy(*partition_cols).orderBy("content").rangeBetween(0, 0)
    )

    is_group_start = ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumns(range_keys)
        .repartitionByRange(*partition_cols)
        .withColumn("content", content)
        .withColumn("leader", F.when(is_group_start, F.col("id")))
        .withColumn("leader", F.last("leader", ignorenulls=True).over(running_window))
        .withColumn("run_size", F.sum("copies").over(group_window))
    )

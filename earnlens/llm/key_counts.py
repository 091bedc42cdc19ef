"""Corpus-wide counts of 64-bit keys, stored in dense vectors indexed by a perfect hash.

The distinct keys are partitioned into shards of bounded size, and a task builds each shard's hash.
Partial counts are scattered into vectors using that hash, and each shard's vectors are summed by
tree aggregation. Neither a task nor the driver ever holds more than a few shards, regardless of
the number of keys, and a hot key present in every document costs only one number per partial count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.arrays import run_offsets
from earnlens.llm.frames import checkpoint
from earnlens.llm.perfect_hash import PerfectHash

PARTIAL_COUNTS_SCHEMA = "keys array<long>, counts array<long>"
# Bytes per key in a shard: the key, its count, and its share of the perfect hash.
KEY_BYTES = 17

_HASH_SCHEMA = "shard int, levels array<array<long>>, keys array<long>"
_COUNT_VECTOR_SCHEMA = "shard int, branch int, counts array<long>"
_INT64_LIST = pa.list_(pa.int64())
# Keys often pack two integers. Taking them modulo a prime makes the shard depend on both.
_PRIME = 1_000_003


@dataclass(frozen=True)
class KeyCounts:
    """Counts in `shard_count` shards. `shards` has each non-empty shard's hash and `counts`."""

    shards: DataFrame
    shard_count: int
    key_count: int

    def rows(self) -> DataFrame:
        """Return one row per `key` with its `count`."""
        return self.shards.select(F.inline(F.arrays_zip("keys", "counts"))).toDF(
            "key", "count"
        )

    def commonest(self, limit: int) -> pa.Table:
        """Collect the shards for a `CountLookup`, keeping each one's top keys, up to `limit` in total."""
        if self.key_count <= limit:
            return self.shards.toArrow()
        truncate = partial(_keep_top_keys, size=limit // self.shard_count)
        return self.shards.mapInArrow(truncate, self.shards.schema).toArrow()


class CountLookup:
    """Executor-side lookup of key counts in the table returned by `KeyCounts.commonest`."""

    def __init__(self, shards: pa.Table, shard_count: int):
        self._shard_count = shard_count
        self._shards = {
            shard_id: (
                _deserialize_hash(shards, row),
                shards["counts"][row].values.to_numpy(),
            )
            for row, shard_id in enumerate(shards["shard"].to_pylist())
        }

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, or zero for missing keys."""
        result = np.zeros(len(keys), np.int64)
        shard_ids = keys % _PRIME % self._shard_count
        order = shard_ids.argsort()
        for indices in np.split(order, run_offsets(shard_ids[order])[:-1])[1:]:
            if shard := self._shards.get(shard_ids[indices[0]]):
                perfect_hash, counts = shard
                slots = perfect_hash.slots(keys[indices])
                result[indices[slots >= 0]] = counts[slots[slots >= 0]]
        return result


def count_keys(
    partial_counts_df: DataFrame, *, shard_keys: int = 2**17, fan_in: int = 8
) -> KeyCounts:
    """Sum partial counts by key. Each input row holds parallel `keys` and `counts` arrays.

    `shard_keys` is the approximate maximum number of keys per shard. Each leaf of a shard's
    aggregation tree sums about `fan_in` partial counts per key, and each internal node sums
    `fan_in` vectors. Neither parameter affects the resulting counts.
    """
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of two or more")
    partial_counts_df = checkpoint(
        partial_counts_df.withColumn("tally", F.monotonically_increasing_id())
    )
    entries = partial_counts_df.select(
        "tally", F.inline(F.arrays_zip("keys", "counts"))
    )
    entries = entries.toDF("tally", "key", "count")
    keys_df = checkpoint(entries.select("key").distinct())
    key_count = keys_df.count()
    entry_count = partial_counts_df.agg(F.zeroifnull(F.sum(F.size("keys")))).first()[0]

    shard_count = max(1, math.ceil(key_count / shard_keys))
    shard = (F.pmod("key", F.lit(_PRIME)) % shard_count).cast("int").alias("shard")
    hashes_df = checkpoint(
        keys_df.select(shard, "key")
        .groupBy("shard")
        .applyInArrow(_build_shard_hash, _HASH_SCHEMA)
    )

    group_cols = ["shard", "branch"]
    branch_count = max(1, math.ceil(entry_count / fan_in / max(key_count, 1)))
    branch = F.pmod(F.hash("tally", "key"), F.lit(branch_count)).alias("branch")
    grouped_entries = entries.select(shard, branch, "key", "count").groupBy(group_cols)
    leaf_hashes_df = hashes_df.withColumn(
        "branch", F.explode(F.sequence(F.lit(0), F.lit(branch_count - 1)))
    )
    vectors = grouped_entries.cogroup(leaf_hashes_df.groupBy(group_cols)).applyInArrow(
        _scatter_counts, _COUNT_VECTOR_SCHEMA
    )
    while branch_count > 1:
        branch_count = math.ceil(branch_count / fan_in)
        next_level_df = vectors.withColumn("branch", F.col("branch") % branch_count)
        vectors = next_level_df.groupBy(group_cols).applyInArrow(
            _sum_count_vectors, _COUNT_VECTOR_SCHEMA
        )
    shards_df = hashes_df.join(vectors.drop("branch").hint("merge"), "shard")
    return KeyCounts(checkpoint(shards_df), shard_count, key_count)


def _build_shard_hash(keys: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": keys["shard"][:1]}
        | _serialize_hash(PerfectHash.of(keys["key"].to_numpy()))
    )


def _scatter_counts(entries: pa.Table, shard: pa.Table) -> pa.Table:
    perfect_hash = _deserialize_hash(shard, 0)
    slots = perfect_hash.slots(entries["key"].to_numpy())
    if (slots < 0).any():
        raise LookupError("a counted key is missing from the hash of its shard")
    vector = np.zeros(len(perfect_hash.keys), np.int64)
    np.add.at(vector, slots, entries["count"].to_numpy())
    return shard.select(["shard", "branch"]).append_column(
        "counts", pa.array([vector], _INT64_LIST)
    )


def _sum_count_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(vector.values.to_numpy() for vector in vectors["counts"])
    return (
        vectors[:1]
        .drop_columns("counts")
        .append_column("counts", pa.array([total], _INT64_LIST))
    )


def _keep_top_keys(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            keys, counts = (
                batch[name][row].values.to_numpy() for name in ("keys", "counts")
            )
            top_indices = np.argsort(-counts, kind="stable")[:size]
            perfect_hash = PerfectHash.of(keys[top_indices])
            vector = counts[top_indices][
                perfect_hash.slots(keys[top_indices]).argsort()
            ]
            columns = _serialize_hash(perfect_hash) | {
                "counts": pa.array([vector], _INT64_LIST)
            }
            yield pa.record_batch({"shard": batch["shard"][row : row + 1]} | columns)


def _serialize_hash(perfect_hash: PerfectHash) -> dict[str, pa.Array]:
    levels = pa.array([perfect_hash.levels], pa.list_(_INT64_LIST))
    return {"levels": levels, "keys": pa.array([perfect_hash.keys], _INT64_LIST)}


def _deserialize_hash(shards: pa.Table, row: int) -> PerfectHash:
    levels = [level.values.to_numpy() for level in shards["levels"][row].values]
    return PerfectHash(levels, shards["keys"][row].values.to_numpy())

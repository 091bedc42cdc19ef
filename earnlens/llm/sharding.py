"""Deterministic shuffling of a table into equally sized shards.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. A row's shard
and slot are computed from its number, and the mapping is invertible. The result is independent of
the input partitioning and needs no sort on a random key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.frames import (
    quoted_columns,
    with_global_row_number,
    deduplicate_by_id,
)

_FEISTEL_ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom permutation of `range(size)`, determined by `seed`.

    The network's domain is `size` rounded up to a power of four. Out-of-range values are encrypted
    again until they are in range (cycle walking), which takes under four passes on average.
    """

    def __init__(self, size: int, seed: int):
        self.size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half) - 1
        self._keys = np.frombuffer(
            hashlib.shake_128(str(seed).encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their positions in the shuffled order."""
        return self._walk(row_numbers, self._encrypt)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (`slot * shards + shard`) back to row numbers."""
        return self._walk(positions, self._decrypt)

    def _walk(
        self, values: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (_splitmix64(right + key) & self._mask)
        return left << self._half | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (_splitmix64(left + key) & self._mask), left
        return left << self._half | right


def assign_shards(
    df: DataFrame, shards: int, *, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` columns.

    Shard sizes differ by at most one row, and slots are consecutive from 0 within each shard.

    The assignment depends only on the set of ids and the seed, so null, empty, very long and
    duplicate texts get no special handling. Rows are deduplicated by id, and rows with a null id
    are dropped. Existing `shard` and `slot` columns are overwritten, and all others pass through.
    Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = deduplicate_by_id(df, id_col).drop("shard", "slot")
    numbered, row_count = with_global_row_number(
        df.select(F.col(id_col).alias("id")), ["id"], "number"
    )
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    assignments = numbered.withColumn("position", permute("number")).select(
        F.col("id").alias(id_col),
        (F.col("position") % shards).cast("int").alias("shard"),
        F.expr(f"position DIV {shards:d}").alias("slot"),
    )
    return df.join(assignments, id_col).select(*quoted_columns(df), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with rows in slot order when read in filename order.

    Rows are range-partitioned by shard and slot, so no single task has to write a whole shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published shifts and multipliers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31

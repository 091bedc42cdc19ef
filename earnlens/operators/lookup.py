"""Join a large, possibly skewed DataFrame to a lookup table of unknown size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.session import materialize

BROADCAST_BYTES = 48 * 2**20
_ENTRY_BYTES = 48

# Number of most frequent keys to salt. Any other key has under 0.1% of the rows.
_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01
_MIN_SALTS = 64


class Lookup:
    """A flat lookup table that is materialized once and broadcast only if it is small enough.

    Pass `size`, the sum of `estimate_row_bytes`, if the table is already materialized and measured.
    """

    def __init__(self, table: DataFrame, size: int | None = None):
        if size is None:
            table = materialize(table)
            # A single task reads just enough rows to tell whether the table is too large to broadcast.
            limited = table.coalesce(1).limit(BROADCAST_BYTES // _ENTRY_BYTES + 2)
            size = limited.agg(F.zeroifnull(F.sum(estimate_row_bytes(table)))).first()[
                0
            ]
        self.table = table
        self.is_empty = size == 0
        self.is_small = size <= BROADCAST_BYTES

    def join(
        self,
        rows: DataFrame,
        on: str | list[str],
        how: str = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Return the equivalent of `rows.join(table, on, how)` for an inner, left, semi or anti join.

        Pass `hot_keys=False` to skip hot key detection when `rows` is known not to be skewed.
        """
        keys = [on] if isinstance(on, str) else on
        if self.is_small:
            return rows.join(F.broadcast(self.table), keys, how)
        if hot_keys:
            return salted_join(rows, self.table, keys, how)
        return rows.join(self.table.hint("merge"), keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across tasks.

    Detecting hot keys costs an extra pass over the key columns of `rows`. It affects only the
    partitioning, never the result. Rows of `table` are replicated once per salt, so a key's salt
    count is capped at its sampled row count, which keeps replication to about 1% of the matches.
    """
    max_salts = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALTS
    )
    # Compare keys by hash so that null can be a hot key too.
    key_hash = F.xxhash64(*keys)
    key_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=1).groupBy(key_hash.alias("_hot")).count()
    )
    top_keys = key_counts.filter("count > 1").orderBy(F.desc("count")).limit(_HOT_KEYS)
    salt_count = F.least("count", F.lit(max_salts)).cast("int").alias("_salts")
    hot_keys = F.broadcast(materialize(top_keys.select("_hot", salt_count)))
    is_hot = key_hash == F.col("_hot")

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition id spreads out exact duplicates. Unlike a random salt, it is stable on retry.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = rows.join(hot_keys, is_hot, "left").select(
        *rows.columns, row_salt.alias("_salt")
    )
    replicated = table.join(hot_keys, is_hot, "left").select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table: entry overhead, 8 bytes per column and string data."""
    fixed_bytes = F.lit(_ENTRY_BYTES + 8 * len(table.columns))
    string_columns = (name for name, dtype in table.dtypes if dtype == "string")
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_columns), fixed_bytes
    )

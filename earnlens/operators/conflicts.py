"""First-come, first-served conflict resolution for claimants that each need all of their keys.

A claimant wins unless an earlier winner holds one of its keys. Each outcome can depend on the
previous one, so resolving one step per Spark pass would take as many passes as the longest
dependency chain. Instead, the claims are reduced to a conflict graph and range-partitioned by
claimant, and each task resolves its partition in order. Only claimants that depend on an earlier
partition are deferred to another pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.operators.lookup import Lookup
from earnlens.session import materialize

# Target number of graph edges per range partition. A task keeps one number in memory per edge.
RANGE_ENTRIES = 2**19


def resolve_key_conflicts(
    claims: DataFrame, keys: list[str], claimant_col: str
) -> DataFrame:
    """Return the claimants that share a key with another claimant and win all of their keys.

    `claimant_col` is an integer column, and lower values take priority. A claimant must not claim
    the same key twice. Every pass resolves at least the whole first partition, so even a dependency
    chain through all claimants takes only as many passes as there are partitions.
    """
    pending = materialize(build_conflict_graph(claims, keys, claimant_col))
    winners = pending.select("claimant").limit(0)
    while edge_count := pending.count():
        remaining = materialize(
            _run_resolution_round(pending, math.ceil(edge_count / RANGE_ENTRIES))
        )
        won = remaining.filter("has_won")
        undecided = remaining.filter("NOT has_won").drop("has_won")
        winners = winners.union(won.select("claimant"))
        if undecided.isEmpty():
            break
        losers = Lookup(won.select("contest")).join(undecided, "contest", "left_semi")
        losers = Lookup(losers.select("claimant").distinct())
        pending = materialize(losers.join(undecided, "claimant", "left_anti"))
    return winners.distinct().toDF(claimant_col)


def build_conflict_graph(
    claims: DataFrame, keys: list[str], claimant_col: str
) -> DataFrame:
    """Return (`contest`, `claimant`) edges, where keys with the same claimants form one conflict.

    Overlapping loads share hundreds of keys, so the graph is far smaller than the claims. A set of
    claimants may be huge, so it is identified by its size, minimum, maximum and a 128-bit digest.
    """
    claimant_id = F.col(claimant_col).cast("bigint")
    digests = [
        F.bit_xor(F.xxhash64(F.lit(salt), claimant_id)).alias(f"digest_{salt}")
        for salt in (0, 1)
    ]
    bounds = F.min(claimant_id).alias("earliest"), F.max(claimant_id).alias("latest")
    fingerprints = claims.groupBy(keys).agg(
        F.count(claimant_id).alias("rivals"), *bounds, *digests
    )
    distinct_conflicts = fingerprints.filter("rivals > 1").dropDuplicates(
        fingerprints.drop(*keys).columns
    )
    conflicts = Lookup(
        distinct_conflicts.select(
            *keys, F.monotonically_increasing_id().alias("contest")
        )
    )
    return (
        conflicts.join(claims, keys)
        .select("contest", claimant_id.alias("claimant"))
        .dropna()
    )


def _run_resolution_round(pending: DataFrame, num_partitions: int) -> DataFrame:
    """Run one pass and return the edges of claimants that have not lost, with a `has_won` flag.

    A claimant with more than `RANGE_ENTRIES` edges is excluded from the range partitions. It wins
    once it is first in all of its conflicts; until then, later claimants in them stay undecided.
    """
    large_claimants = Lookup(
        pending.groupBy("claimant").count().filter(F.col("count") > RANGE_ENTRIES)
    )
    with_counts = large_claimants.join(pending, "claimant", "left")
    is_large = F.isnotnull("count")
    first_claimants = with_counts.groupBy("contest").agg(
        F.min("claimant").alias("front"),
        F.min(F.when(is_large, F.col("claimant"))).alias("large_front"),
    )
    edges = materialize(Lookup(first_claimants).join(with_counts, "contest"))

    blocked_by_large = (F.col("large_front") < F.col("claimant")).eqNullSafe(True)
    small_edges = edges.filter(~is_large).select(
        "claimant", "contest", "front", blocked_by_large
    )
    partitioned = small_edges.repartitionByRange(
        num_partitions, "claimant"
    ).sortWithinPartitions("claimant")
    remaining = _resolve_within_ranges(partitioned)
    if large_claimants.is_empty:
        return remaining
    is_first_in_all = F.bool_and(F.col("front") == F.col("claimant")).alias("has_won")
    large_outcomes = Lookup(
        edges.filter(is_large).groupBy("claimant").agg(is_first_in_all)
    )
    return remaining.unionByName(large_outcomes.join(pending, "claimant"))


def _resolve_within_ranges(partitioned: DataFrame) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        won = set()
        undecided = set()
        remaining = []
        partition_min = math.inf
        for claimant, claimant_edges in groupby(
            chain.from_iterable(edge_batches), itemgetter(0)
        ):
            _, conflicts, first_claimants, blocked_by_large = zip(*claimant_edges)
            partition_min = min(partition_min, claimant)
            if won.isdisjoint(conflicts):
                is_locally_resolvable = min(
                    first_claimants
                ) >= partition_min and not any(blocked_by_large)
                has_won = is_locally_resolvable and undecided.isdisjoint(conflicts)
                (won if has_won else undecided).update(conflicts)
                remaining += [(claimant, conflict, has_won) for conflict in conflicts]
        if remaining:
            yield pa.record_batch(
                list(zip(*remaining)), ["claimant", "contest", "has_won"]
            )

    return partitioned.mapInArrow(
        resolve_partition, "claimant bigint, contest bigint, has_won boolean"
    )

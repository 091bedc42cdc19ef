"""Approximate nearest neighbour search over the tickers' recent P/E profiles.

Profiles are partitioned into cells around k-means centroids, as in an inverted file (IVF) index.
Each query first searches its own cell, which gives an upper bound on its neighbour distances. It
then probes only the cells whose boundary lies well within that bound. The same algorithm runs at
every data size, and no step uses sampling.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.models.arrays import to_dense_matrix, sum_over_batches
from earnlens.session import materialize

# Approximate cap on both queries and candidates per tile, which bounds task size for skewed cells.
_TILE = 4_096

# Number of profiles whose distances are held in memory at once.
_CHUNK_ROWS = 256


class NeighbourSearchResult(NamedTuple):
    """The nearest neighbours, and a one-row DataFrame with the number of profile `comparisons`."""

    nearest: DataFrame
    effort: DataFrame


def find_nearest_profiles(
    profiles_df: DataFrame,
    count: int = 5,
    reach: float = 0.35,
    kmeans_iterations: int = 3,
) -> NeighbourSearchResult:
    """Find each ticker's `count` nearest neighbours (all, if there are fewer) and exact distances.

    A cell is pruned if its boundary is further than `reach` times the distance to the last
    neighbour found in the query's own cell. A `reach` of 1 gives an exact search. Much lower values
    lose little recall, because in 60 dimensions a neighbour rarely lies directly across a boundary.
    `kmeans_iterations` is the number of iterations used to fit the centroids.
    """
    profiles_df = materialize(profiles_df)
    # Small enough to broadcast: sqrt(n) centroids take 15 MB for a billion tickers.
    centroids_bc = profiles_df.sparkSession.sparkContext.broadcast(
        _fit_centroids(profiles_df, kmeans_iterations)
    )

    @F.arrow_udf("int")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(to_dense_matrix(points), centroids_bc.value), pa.int32()
        )

    @F.arrow_udf("array<int>")
    def find_probe_cells(
        points: pa.Array, own: pa.Array, distance: pa.Array
    ) -> pa.Array:
        chunks = map(
            _split_into_chunks,
            (to_dense_matrix(points), own.to_numpy(), distance.to_numpy()),
        )
        return pa.concat_arrays(
            list(map(partial(_cells_within, centroids_bc.value), *chunks))
        )

    indexed_df = materialize(profiles_df.withColumn("cell", assign_cell("profile")))
    # Duplicate profiles are interchangeable as neighbours, so at most `count` + 1 are needed.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("ticker")
    )
    candidates_df = (
        indexed_df.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= count + 1)
        .drop("copy")
    )
    candidates_df = materialize(candidates_df)
    in_cell_matches_df = materialize(
        _keep_nearest(_search_cells(indexed_df, candidates_df, count), count)
    )

    kth_distance_df = in_cell_matches_df.filter(F.col("position") == count).select(
        "ticker", "distance"
    )
    search_radius = F.coalesce(reach * F.col("distance"), F.lit(math.inf))
    probe_cells_df = indexed_df.join(kth_distance_df, "ticker", "left").select(
        "ticker",
        "profile",
        find_probe_cells("profile", "cell", search_radius).alias("cells"),
    )
    probes_df = materialize(probe_cells_df).select(
        "ticker", "profile", F.explode("cells").alias("cell")
    )
    matches_df = in_cell_matches_df.drop("position").union(
        _search_cells(probes_df, candidates_df, count)
    )

    query_counts_df = (
        indexed_df.union(probes_df).groupBy("cell").agg(F.count("*").alias("seekers"))
    )
    cell_counts_df = query_counts_df.join(candidates_df.groupBy("cell").count(), "cell")
    comparisons_df = cell_counts_df.selectExpr("sum(seekers * count) AS comparisons")
    return NeighbourSearchResult(_keep_nearest(matches_df, count), comparisons_df)


def _fit_centroids(profiles_df: DataFrame, iterations: int) -> np.ndarray:
    if not (num_cells := math.isqrt(profiles_df.count())):
        return np.empty((0, 0))
    seed_profiles = (
        profiles_df.orderBy(F.xxhash64("ticker")).limit(num_cells).toArrow()["profile"]
    )
    centres = np.unique(to_dense_matrix(seed_profiles), axis=0)
    for _ in range(iterations):
        shape = (len(centres), 1 + centres.shape[1])
        sums = sum_over_batches(
            profiles_df.select("profile"), partial(_cell_sums, centres), shape
        )
        sums = sums[sums[:, 0] > 0]
        centres = sums[:, 1:] / sums[:, :1]
    return centres


def _cell_sums(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per cell: its profile count, followed by the sum of its profiles."""
    points = to_dense_matrix(batch["profile"])
    sums = np.zeros((len(centres), 1 + points.shape[1]))
    np.add.at(
        sums, _nearest_centroids(points, centres), np.insert(points, 0, 1, axis=1)
    )
    return sums


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(chunk, centres).argmin(axis=1)
            for chunk in _split_into_chunks(points)
        ]
    )


def _cells_within(
    centres: np.ndarray, points: np.ndarray, own: np.ndarray, distance: np.ndarray
) -> pa.Array:
    """For each point, list the other cells whose boundary with its `own` is within `distance`."""
    rows = np.arange(len(points))
    partial_distances = _partial_squared_distances(points, centres)
    centre_sq_distances = (
        _partial_squared_distances(centres[own], centres)
        + (centres**2).sum(axis=1)[own, None]
    )
    boundary_distances = (partial_distances - partial_distances[rows, own, None]) / (
        2 * np.sqrt(centre_sq_distances.clip(1e-18))
    )
    in_range = boundary_distances < distance[:, None]
    in_range[rows, own] = False
    offsets = np.append(0, in_range.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, in_range.nonzero()[1].astype(np.int32))


def _keep_nearest(pairs_df: DataFrame, count: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("ticker").orderBy("distance", "neighbour")
    )
    ranked_df = pairs_df.select(
        "ticker", position.alias("position"), "neighbour", "distance"
    )
    return ranked_df.filter(F.col("position") <= count)


def _search_cells(
    queries_df: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Find each query's nearest candidates in every tile of the cells it probes.

    Each cell is split into a grid of tiles. A query is replicated across one row of the grid, and a
    candidate across one column.
    """
    is_query = F.col("seeking")
    combined_df = queries_df.withColumn("seeking", F.lit(True)).unionByName(
        candidates_df.withColumn("seeking", F.lit(False))
    )
    grid_sizes_df = combined_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_query) / _TILE).alias("rows"),
        F.ceil(F.count_if(~is_query) / _TILE).alias("columns"),
    )

    def explode_grid_indices(size_col: str, is_hashed: Column) -> Column:
        bucket = F.array(F.pmod(F.xxhash64("ticker"), F.col(size_col)))
        return F.explode(
            F.when(is_hashed, bucket).otherwise(
                F.sequence(F.lit(0), F.col(size_col) - 1)
            )
        )

    def search(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["seeking"])
        candidates = tile.filter(pc.invert(tile["seeking"]))
        return _search_tile(queries, candidates, count)

    # The grid sizes are small enough to broadcast: one row per centroid.
    return (
        combined_df.join(
            F.broadcast(grid_sizes_df.filter("rows > 0 AND columns > 0")), "cell"
        )
        .withColumn("row", explode_grid_indices("rows", is_query))
        .withColumn("column", explode_grid_indices("columns", ~is_query))
        .groupBy("cell", "row", "column")
        .applyInArrow(search, "ticker string, neighbour string, distance double")
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    if not (queries.num_rows and candidates.num_rows):
        empty = pa.array([], pa.string())
        return pa.table({"ticker": empty, "neighbour": empty, "distance": np.empty(0)})
    query_idx, candidate_idx, distance = _find_k_nearest(
        to_dense_matrix(queries["profile"]),
        to_dense_matrix(candidates["profile"]),
        count + 1,
    )
    tickers = queries["ticker"].take(query_idx)
    neighbours = candidates["ticker"].take(candidate_idx)
    pairs = pa.table({"ticker": tickers, "neighbour": neighbours, "distance": distance})
    return pairs.filter(pc.not_equal(tickers, neighbours))


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and distances for each query's `count` nearest."""
    count = min(count, len(candidates))
    top_k_chunks = [
        _partial_squared_distances(chunk, candidates)
        .argpartition(count - 1, axis=1)[:, :count]
        .flatten()
        for chunk in _split_into_chunks(queries)
    ]
    query_idx = np.repeat(np.arange(len(queries)), count)
    candidate_idx = np.concatenate(top_k_chunks)
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(queries[query_idx] - candidates[candidate_idx], axis=1),
    )


def _partial_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (targets**2).sum(axis=1) - 2 * points @ targets.T


def _split_into_chunks(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        matrix[start : start + _CHUNK_ROWS]
        for start in range(0, len(matrix), _CHUNK_ROWS)
    ]

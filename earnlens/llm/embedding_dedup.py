"""Near-duplicate embedding detection using lattice LSH, verified by cosine similarity.

Exact duplicates are collapsed first. In each of several hash tables, every distinct vector probes
its home cell and the nearest neighboring cells (see `lattice`), and is compared with the vectors
indexed in each. Two vectors can collide in many cells, but each cell can tell whether it is the
first, and only the first counts the link. Cells therefore emit link counts and a spanning forest
instead of a list of pairs.

Larger inputs need more hash tables. Tables are processed sequentially, so only one table's shuffle
data is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.batches import group_offsets
from earnlens.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from earnlens.llm.frames import checkpoint, deduplicate_by_id
from earnlens.llm.lattice import LatticeHash, collides, probes_cell
from earnlens.llm.tiles import TILE_KEYS, map_tiles
from earnlens.operators.lookup import salted_join

# Comparing a vector with this many others costs about as much as shuffling it once more.
_VECTORS_PER_CELL = 128
_MIN_CELLS = 64
_HASH_BATCH_SIZE = 2048
_PROBE_BATCH_SIZE = 256


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    *,
    recall: float = 0.99,
    probes: int = 2,
    seed: int = 0,
    part_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each vector's id, `n_links`, `component_id` (smallest connected id) and `kept` flag.

    Every link has a cosine similarity of at least `min_cosine`. A pair exactly at the threshold is
    found with probability `recall` regardless of input size, closer pairs with higher probability,
    and exact duplicates always. `part_rows` limits how much of a skewed cell one task compares, and
    does not affect the result.

    A vector has no links if it is null, empty or zero, or contains a null, NaN or infinity. Vectors
    of different dimensions are never linked. Rows are deduplicated by id, null ids are dropped, and
    no other column is read, regardless of its name. Empty input gives no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    rows = (
        deduplicate_by_id(vectors, id_col)
        .select(id_col, vector_col)
        .toDF("id", "vector")
    )
    valid = rows.filter(_is_finite_nonzero(F.col("vector")))
    invalid = rows.filter(~_is_finite_nonzero(F.col("vector"))).select(
        "id", F.lit(0), "id"
    )
    min_id = F.min("id").cast("long").alias("node")
    distinct = checkpoint(
        valid.groupBy("vector").agg(min_id, F.count("*").alias("copies"))
    )

    num_cells = max(_MIN_CELLS, distinct.count() / _VECTORS_PER_CELL)
    hasher = LatticeHash.tuned(num_cells, min_cosine, recall, probes, seed)
    hashed = checkpoint(distinct.withColumn("cells", _cell_keys(hasher)))

    def search_table(table: int) -> DataFrame:
        """Find edges in one hash table. Each vector's home `bucket` is the one with `probe` 0."""
        table_cells = F.slice("cells", table * (1 + probes) + 1, 1 + probes)
        exploded = hashed.select(
            *distinct.columns, F.posexplode(table_cells).alias("probe", "bucket")
        )
        find_edges = partial(
            _find_tile_edges, hasher=hasher, table=table, min_cosine=min_cosine
        )
        return checkpoint(
            map_tiles(exploded, find_edges, f"{EDGE_SCHEMA}, links long", part_rows)
        )

    edges = reduce(DataFrame.union, map(search_table, range(hasher.tables)))
    components = connected_components(edges.filter("parent < node").drop("links"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    # Join duplicates to their representative on a 128-bit digest to avoid reshuffling the vectors.
    digest = [F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low")]
    labeled = distinct.select("node", "copies", *digest)
    labeled = (
        labeled.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "high",
            "low",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    return (
        salted_join(valid.select("id", *digest), labeled, ["high", "low"], "inner")
        .select("id", "n_links", "component_id")
        .union(invalid)
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .withColumnRenamed("id", id_col)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.array_size(F.array_compact(vector)) == F.array_size(vector)
    return F.coalesce(has_no_nulls & (max_abs > 0) & (max_abs < math.inf), F.lit(False))


def _cell_keys(hasher: LatticeHash) -> Column:
    """Return the keys of the cells that `vector` probes, concatenated in hash table order."""

    @F.arrow_udf("array<long>")
    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        dimensions = embeddings.value_lengths().to_numpy()
        keys = np.empty(
            (len(embeddings), hasher.tables * (1 + hasher.probes)), np.int64
        )
        for dimension in np.unique(dimensions):
            indices = np.flatnonzero(dimensions == dimension)
            for chunk in np.array_split(
                indices, math.ceil(len(indices) / _HASH_BATCH_SIZE)
            ):
                vectors, squared_norms = _to_scaled_matrix(embeddings.take(chunk))
                unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
                keys[chunk] = np.hstack(
                    [hasher.cells(unit_vectors, n) for n in range(hasher.tables)]
                )
        return pa.array(list(keys), pa.list_(pa.int64()))

    return hash_vectors("vector")


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their squared norms, scaled by powers of two to stay in range."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, (vectors**2).sum(axis=1)


def _find_tile_edges(
    batch: pa.RecordBatch, hasher: LatticeHash, table: int, min_cosine: float
) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(batch), np.int64)
    tile_offsets = group_offsets(batch, TILE_KEYS).tolist()
    for start, stop in zip(tile_offsets, tile_offsets[1:]):
        if stop - start > 1:
            for queries, matches in _first_collision_pairs(
                batch[start:stop], hasher, table, min_cosine
            ):
                queries = queries + start
                matches = matches + start
                np.add.at(link_counts, queries, copies[matches])
                np.add.at(link_counts, matches, copies[queries])
                union_find.unite(queries, matches)
    columns = {"node": nodes, "parent": union_find.smallest_ids(), "links": link_counts}
    return pa.record_batch(columns).filter(link_counts > 0)


def _first_collision_pairs(
    tile: pa.RecordBatch, hasher: LatticeHash, table: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs that meet `min_cosine` and whose first collision is in this tile."""
    vectors, squared_norms = _to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    parts = tile["part"].to_numpy()
    is_cross_part = tile["low_part"][0] != tile["high_part"][0]
    home_rows = np.flatnonzero(tile["probe"].to_numpy() == 0)
    cells = []

    for start in range(0, len(tile), _PROBE_BATCH_SIZE):
        chunk = slice(start, start + _PROBE_BATCH_SIZE)
        norm_products = np.sqrt(
            np.outer(squared_norms[chunk], squared_norms[home_rows])
        )
        queries, matches = np.nonzero(
            vectors[chunk] @ vectors[home_rows].T / norm_products >= min_cosine
        )
        queries = queries + start
        matches = home_rows[matches]
        keep = parts[queries] != parts[matches] if is_cross_part else queries != matches
        if not keep.any():
            continue
        if not cells:
            unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
            cells = [
                hasher.cells(unit_vectors, table_index)
                for table_index in range(table + 1)
            ]
        for earlier_cells in cells[:-1]:
            queries, matches = queries[keep], matches[keep]
            keep = ~collides(earlier_cells[queries], earlier_cells[matches])
        # If both vectors probe each other's home cell, count only the probe from the smaller id.
        keep &= (nodes[queries] < nodes[matches]) | ~probes_cell(
            cells[-1][matches], cells[-1][queries]
        )
        yield queries[keep], matches[keep]

"""Distributed connected components for graphs too large for a single task or the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.batches import rebatch_by_group
from earnlens.llm.frames import checkpoint
from earnlens.operators.lookup import salted_join

EDGE_SCHEMA = "node long, parent long"

_CONTRACTION_BATCH_BYTES = 2**23


class UnionFind:
    """Union-find over the rows of a batch. Reduces any number of edges to at most one per node."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node_of_row = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def unite(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        root = self._root
        left = root[self._node_of_row[left_rows]]
        right = root[self._node_of_row[right_rows]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := root[root], root):
                root[:] = grandparents
            left, right = root[left], root[right]

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in each row's component."""
        return self._ids[self._root[self._node_of_row]]

    def links(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root, the component's smallest node."""
        is_child = self._root != np.arange(len(self._root))
        return pa.record_batch(
            {"node": self._ids[is_child], "parent": self._ids[self._root[is_child]]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component_id`, the smallest node in its component.

    Each edge points from a `node` to a smaller `parent`. As in Kiveris et al. (2014), two steps
    alternate until the graph is a star forest: each edge is redirected to its parent's smallest
    parent, then each task contracts its local edges. Path lengths halve with every iteration. Only
    the first step is skewed by parents with many children, so it uses a salted join.
    """
    edges = checkpoint(_contract_edges(edges))
    while not _is_star_forest(edges):
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        redirected = salted_join(edges, grandparents, ["parent"], "left")
        redirected = redirected.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        edges = checkpoint(_contract_edges(redirected))
    return edges.withColumnRenamed("parent", "component_id")


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["node"], _CONTRACTION_BATCH_BYTES):
            union_find = UnionFind(np.concatenate([batch["node"], batch["parent"]]))
            rows = np.arange(len(batch))
            union_find.unite(rows, rows + len(batch))
            yield union_find.links()

    # Sort on both columns so that a retried task produces the same batches, and so the same edges.
    sorted_edges = edges.repartition("node").sortWithinPartitions("node", "parent")
    return sorted_edges.mapInArrow(contract, EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()

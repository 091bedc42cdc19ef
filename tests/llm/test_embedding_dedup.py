import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earnlens.llm import lattice, queries
from earnlens.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import corpus
from tests.support import rows


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate another with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    normalized = unit(np.asarray(vectors, float))
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    groups = corpus.components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), group, vec_id == group)
        for vec_id, group in groups.items()
    ]


def make_embedding_table(vectors):
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = lattice.nearest_lattice_points(points)
    assert len(lattice.NEIGHBOURS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and np.isin(
        (nearest % 1).sum(axis=1), (0, 4)
    ).all()
    assert ((points - nearest) @ lattice.NEIGHBOURS.T <= 1).all()


@pytest.mark.parametrize("cells", [64, 10**5])
def test_tuned_hash_meets_recall_and_collision_targets(cells):
    rng = np.random.default_rng(2)
    vectors = unit(rng.normal(size=(3000, 64)))
    near_duplicates = make_vectors_at_cosine(vectors, 0.9, rng)
    hasher = lattice.LatticeHash.tuned(cells, cosine=0.9, recall=0.95, probes=2, seed=0)
    keys = [
        (hasher.cells(vectors, n), hasher.cells(near_duplicates, n))
        for n in range(hasher.tables)
    ]
    assert np.any([lattice.collides(*pair) for pair in keys], axis=0).mean() > 0.93
    _, bucket_sizes = np.unique(keys[0][0][:, 0], return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 3000**2 < 3 / cells
    assert (
        hasher.tables
        < lattice.LatticeHash.tuned(cells, 0.9, 0.95, probes=0, seed=0).tables
    )


def test_query_has_high_recall_at_threshold_and_no_false_positives(spark, tmp_path):
    rng = np.random.default_rng(3)
    above = unit(rng.normal(size=(600, 64)))
    below = unit(rng.normal(size=(200, 64)))
    vectors = np.vstack(
        [
            above,
            make_vectors_at_cosine(above, 0.9001, rng),
            below,
            make_vectors_at_cosine(below, 0.8999, rng),
        ]
    )
    pq.write_table(
        make_embedding_table(vectors.astype(np.float32)),
        tmp_path / "embeddings.parquet",
    )
    actual = rows(queries.embedding_groups(spark, str(tmp_path)))
    expected = brute_force_dedup(vectors)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) > 0.97 * sum(row[1] for row in expected) > 1100


def test_counts_each_edge_once_in_dense_cluster(spark, many_partitions):
    rng = np.random.default_rng(4)
    chain = [unit(rng.normal(size=(1, 16)))]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(chain[-1], 0.92, rng))
    cluster = make_vectors_at_cosine(
        np.repeat(unit(rng.normal(size=(1, 16))), 150, axis=0), 0.96, rng
    )
    vectors = rng.permutation(
        np.vstack([*chain, cluster, *[cluster[:2]] * 40, rng.normal(size=(99, 16))])
    )
    df = spark.createDataFrame(make_embedding_table(vectors))
    actual = find_near_duplicate_vectors(df, recall=1 - 1e-7, part_rows=40)
    assert rows(actual) == brute_force_dedup(vectors)


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    near_duplicates = [[1.0, 0.0], [1.0, -0.0], [1e300, 1e290], [1e-300, 0.0]]
    on_threshold = [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]]
    records = [
        *enumerate([*invalid, *near_duplicates, *on_threshold]),
        (12, near_duplicates[0]),
        (None, near_duplicates[0]),
    ]
    df = spark.createDataFrame(records, "vec_id long, embedding array<double>")
    assert rows(find_near_duplicate_vectors(corpus.with_conflicting_columns(df))) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 12, n == 12) for n in range(12, 16)),
        *((n, 1, 16, n == 16) for n in (16, 17)),
    ]


def test_handles_empty_input(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert rows(find_near_duplicate_vectors(df)) == []

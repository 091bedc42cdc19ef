"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice (Jégou et al., 2008).

E8 is the densest lattice in eight dimensions. Its nearly spherical Voronoi cells give nearby
vectors a higher collision probability than cubes of the same volume do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

DIMENSIONS = 8

# The mean squared distance, per dimension, from a random point to the nearest point of E8.
_QUANTISATION_ERROR = 929 / 12960
# Above this many cells, adding another lattice to the key works better than shrinking the cells.
_CELLS_PER_LATTICE = 1000
_SIMULATED_PAIRS = 10_000
# Rounding to this fixed-point grid makes projections exact, so a vector hashes the same in every task.
_GRID = 2.0**20


def _shortest_vectors() -> np.ndarray:
    integer_points = np.array(list(product((-1.0, 0.0, 1.0), repeat=DIMENSIONS)))
    half_integer_points = np.array(list(product((-0.5, 0.5), repeat=DIMENSIONS)))
    points = np.concatenate([integer_points, half_integer_points])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a cell to its 240 adjacent cells.
NEIGHBOURS = _shortest_vectors()


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, plus those points shifted by one half in
    every coordinate.
    """
    unshifted = _nearest_even_sum_points(points)
    shifted = _nearest_even_sum_points(points - 0.5) + 0.5
    use_unshifted = ((points - unshifted) ** 2).sum(axis=1) <= (
        (points - shifted) ** 2
    ).sum(axis=1)
    return np.where(use_unshifted[:, None], unshifted, shifted)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.copysign(
        1, points[odd_rows, max_error_dim] - rounded[odd_rows, max_error_dim]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` hash functions.

    Each function projects a vector onto `lattices` copies of E8, multiplying it by `scale`. In each
    table, a vector is assigned to one cell and probes the `probes` cells with the nearest boundaries.
    """

    tables: int
    lattices: int
    scale: float
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls, num_cells: float, cosine: float, recall: float, probes: int, seed: int
    ) -> LatticeHash:
        """Choose parameters so that pairs at similarity `cosine` collide with probability `recall`.

        Unrelated vectors share a cell with probability `1 / num_cells`. The per-table collision
        probability is estimated from simulated pairs. It is independent of the data, because a
        Gaussian projection of two unit vectors depends only on the angle between them.
        """
        lattices = max(1, math.ceil(math.log(num_cells, _CELLS_PER_LATTICE)))
        variance = (
            num_cells ** (2 / (lattices * DIMENSIONS)) / (4 * math.pi)
            - _QUANTISATION_ERROR
        )
        single_table = cls(1, lattices, math.sqrt(variance), probes, seed)

        rng = np.random.default_rng(seed)
        shape = (_SIMULATED_PAIRS, lattices * DIMENSIONS)
        first, noise = rng.normal(0, single_table.scale, (2, *shape))
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        shifts = rng.uniform(0, 2, shape)
        weights = rng.integers(2**63, size=shape[1])
        keys = (
            single_table._keys(points + shifts, weights) for points in (first, second)
        )
        miss_rate = (np.count_nonzero(~collides(*keys)) + 0.5) / (_SIMULATED_PAIRS + 1)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell key in `table`, followed by the keys of the cells it probes."""
        input_dim = unit_vectors.shape[1]
        projected_dim = self.lattices * DIMENSIONS
        rng = np.random.default_rng([self.seed, input_dim, table])
        projection = np.rint(rng.normal(0, _GRID, (input_dim, projected_dim)))
        points = np.rint(unit_vectors * _GRID) @ projection * (self.scale / _GRID**2)
        points += rng.uniform(0, 2, projected_dim)
        return self._keys(
            points, rng.integers(2**63, size=projected_dim)
        ) + rng.integers(2**63)

    def _keys(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute cell and probe keys. Keys are linear in cell coordinates, so a probe is one addition."""
        blocks = points.reshape(-1, DIMENSIONS)
        nearest = nearest_lattice_points(blocks)
        cell_keys = (2 * nearest).astype(np.int64).reshape(points.shape) @ weights
        key_deltas = (
            weights.reshape(-1, DIMENSIONS) @ (2 * NEIGHBOURS.T).astype(np.int64)
        ).ravel()

        keys = [cell_keys]
        probe_scores = ((blocks - nearest) @ NEIGHBOURS.T).reshape(
            len(points), len(key_deltas)
        )
        for _ in range(self.probes):
            best_neighbour = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(best_neighbour)), best_neighbour] = -np.inf
            keys.append(cell_keys + key_deltas[best_neighbour])
        return np.column_stack(keys)


def probes_cell(query_keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    """Return whether each query shares or probes its target's cell, given `LatticeHash.cells` rows."""
    return (query_keys == target_keys[..., :1]).any(axis=-1)


def collides(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return probes_cell(first, second) | probes_cell(second, first)

"""Array building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_offsets(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, followed by the row count."""
    edge = np.empty(len(first) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(first[1:], first[:-1], out=edge[1:-1])
    for column in others:
        edge[1:-1] |= column[1:] != column[:-1]
    return edge.nonzero()[0]


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive pieces of these sizes: its piece, and its place in it."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    return piece, np.arange(len(piece)) - sizes_to_offsets(sizes)[piece]


def split_by_weight(offsets: np.ndarray, weight: int) -> list[slice]:
    """Group consecutive pieces so that each group exceeds `weight` by its last piece at most."""
    edges = run_offsets(offsets[:-1] // weight).tolist()
    return [slice(start, stop) for start, stop in zip(edges, edges[1:])]


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """For pairs of positions, over how many symbols they agree, up to each pair's `limit`."""
    lengths = np.zeros(len(left), np.int64)
    active, length = np.flatnonzero(limit > 0), 0
    while len(active):
        rest = symbols[length:]
        active = active[rest.take(left[active]) == rest.take(right[active])]
        length += 1
        lengths[active] = length
        active = active[limit[active] > length]
    return lengths


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class RangeMinimumQuery:
    """A sparse table, which gives the least value of any range from two lookups."""

    def __init__(self, values: np.ndarray):
        self._size = size = len(values)
        table = np.empty((size.bit_length(), size), values.dtype)
        table[0] = values
        for level in range(1, len(table)):
            half, below = 1 << (level - 1), table[level - 1]
            np.minimum(below[:-half], below[half:], out=table[level, :-half])
        self._table = table.ravel()

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The minimum of `values[start:stop]` for each of these ranges, none of them empty."""
        level = np.frexp(stop - start)[1].astype(np.int64) - 1
        row = level * self._size
        return np.minimum(
            self._table[row + start], self._table[row + stop - (1 << level)]
        )

"""An FM-index of one shard (Ferragina and Manzini, 2000), and matching statistics against it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earnlens.llm.arrays import RangeMinimumQuery, run_offsets
from earnlens.llm.wavelet_tree import WaveletTree


class MatchIntervals(NamedTuple):
    """Matched intervals as parallel arrays: stream index, start, end and smallest matching owner."""

    streams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class FMIndex:
    """The Burrows-Wheeler transform of `text` in a wavelet tree. The text itself is not stored.

    `owners` assigns an owner id to each position, and the index can find the smallest owner over
    all occurrences of a pattern. Texts must be delimited by a separator symbol that appears in no
    pattern, and `text` must also end with it.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray):
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._least_owner = RangeMinimumQuery(owners[suffix_array])

    def matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int,
    ) -> MatchIntervals:
        """Match each stream `symbols[starts[i]:ends[i]]` against owners below `owner_limits[i]`.

        Backward search extends a match to the left while it still occurs in such an owner's text,
        which gives the matching statistic at its end position. Matches of at least `min_length`
        symbols are reported. The search then resumes at the end of the last window that the match
        does not cover, so the reported intervals cover exactly the matching windows. Each step is
        vectorised across all streams.
        """
        results = [np.empty((4, 0), np.int64)]
        stream = np.flatnonzero(ends - starts >= min_length)
        end, owner = ends[stream], np.zeros(len(stream), np.int64)
        cursor, sa_ranges = end, np.tile([[0], [self._size]], len(stream))
        while len(stream):
            symbol = symbols[cursor - 1]
            sa_ranges = self._preceding.smaller[symbol] + self._preceding.rank(
                symbol, sa_ranges
            )
            non_empty = np.flatnonzero(sa_ranges[0] < sa_ranges[1])
            min_owner = owner_limits[stream]
            min_owner[non_empty] = self._least_owner.of(*sa_ranges[:, non_empty])
            extended = min_owner < owner_limits[stream]
            cursor, owner = cursor - extended, np.where(extended, min_owner, owner)

            stopped = ~extended | (cursor == starts[stream])
            is_match = stopped & (end - cursor >= min_length)
            results.append(
                np.array([column[is_match] for column in (stream, cursor, end, owner)])
            )
            end[stopped] = cursor[stopped] = (
                np.minimum(end, cursor + min_length)[stopped] - 1
            )
            sa_ranges[:, stopped] = [[0], [self._size]]

            active = end - starts[stream] >= min_length
            stream, cursor, end, owner = (
                column[active] for column in (stream, cursor, end, owner)
            )
            sa_ranges = sa_ranges.compress(active, axis=1)
        return MatchIntervals(*np.concatenate(results, axis=1))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array in memory by prefix doubling, re-sorting only the tied suffixes."""
    size = len(text)
    suffix_array = np.arange(size)
    unresolved = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = text, 1
    while len(unresolved):
        sort_order = keys.argsort()
        suffix_array[unresolved] = suffix_array[unresolved][sort_order]
        group_offsets = run_offsets(keys[sort_order])
        group_sizes = np.diff(group_offsets)
        rank[suffix_array[unresolved]] = np.repeat(
            unresolved[group_offsets[:-1]] + 1, group_sizes
        )
        unresolved = unresolved[np.repeat(group_sizes > 1, group_sizes)]
        tied = suffix_array[unresolved]
        keys = rank[tied] * (size + 1) + rank.take(tied + prefix_length, mode="clip")
        prefix_length *= 2
    return suffix_array

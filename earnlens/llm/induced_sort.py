"""Suffix array and LCP array construction for a shard, by external-memory induced sorting (SA-IS).

A suffix is S-type if it is smaller than the next one, and L-type otherwise. An LMS (leftmost
S-type) suffix is an S-type suffix directly after an L-type one. Given the sorted LMS suffixes, an
upward sweep sorts the L-type suffixes and a downward sweep sorts the rest: whenever a suffix is
popped from the priority queue, the suffix starting one symbol earlier is pushed. The LMS suffixes
are sorted by naming the LMS substrings and recursing on the reduced text (Nong, Zhang and Chan,
2009).

Each queue item carries its longest common prefix (LCP) length with its neighbour in sorted order,
which is induced along with it (Bingmann, Fischer and Osipov, 2013). Queues spill to disk, large
arrays are memory-mapped, and each step allocates only one block's worth of memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from earnlens.llm.arrays import RangeMinimumQuery, common_prefix_lengths, run_offsets
from earnlens.llm.spill import ExternalPriorityQueue, Workspace

MAX_LCP_CAP = 2**15 - 2

# A queue item is one packed integer: the LCP in this many low bits, the suffix position above them.
_LCP_BITS = 16
_LONG_RUN, _RUN_LOOKAHEAD = 3, 1024


class SortedSuffixes(NamedTuple):
    """Sorted suffixes with their LCP array. `shared[i]` is the LCP of entries `i - 1` and `i`.

    `shared` has one more entry than `positions`, and is zero at both ends.
    """

    positions: np.ndarray
    shared: np.ndarray

    @classmethod
    def allocate(
        cls, size: int, text_size: int, workspace: Workspace
    ) -> SortedSuffixes:
        positions = workspace.zeros(size, _position_dtype(text_size))
        return cls(positions, workspace.zeros(size + 1, np.int16))

    def reversed(self) -> SortedSuffixes:
        return SortedSuffixes(self.positions[::-1], self.shared[::-1])


def suffix_array(
    text: np.ndarray, alphabet_size: int, lcp_cap: int, workspace: Workspace
) -> SortedSuffixes:
    """Sort all suffixes of `text` and compute their LCP values, capped at `lcp_cap`.

    Symbols must be less than `alphabet_size`. The text must end with a unique zero sentinel.
    """
    if not 0 < lcp_cap <= MAX_LCP_CAP:
        raise ValueError(f"common prefixes can be counted up to {MAX_LCP_CAP} symbols")
    if len(text) == 1:
        return SortedSuffixes.allocate(1, 1, workspace)
    level = _RecursionLevel(text, alphabet_size, lcp_cap, workspace)
    names, num_distinct = level.name_stretches()
    if num_distinct < len(names):
        reduced = suffix_array(names, num_distinct, lcp_cap, workspace)
    else:
        reduced = SortedSuffixes.allocate(len(names), len(names), workspace)
        for block in workspace.blocks(len(names)):
            reduced.positions[names[block]] = np.arange(block.start, block.stop)
    return level.induce(level.order_valleys(reduced), with_prefixes=True)


class _RecursionLevel:
    """State for one level of the SA-IS recursion. `valleys` holds the LMS positions of `text`."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, lcp_cap: int, workspace: Workspace
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = lcp_cap
        self.workspace = workspace
        self.runs = self._signed_runs()
        # LMS positions are never adjacent, so `position // 2` is a unique lookup index.
        self.valley_number = workspace.zeros(
            len(text) // 2 + 1, _position_dtype(len(text))
        )
        lms_positions = workspace.zeros(len(text) // 2, _position_dtype(len(text)))
        count = 0
        for block in workspace.blocks(len(text)):
            block_lms = self._valleys_among(np.arange(block.start, block.stop))
            lms_positions[count : count + len(block_lms)] = block_lms
            self.valley_number[block_lms // 2] = np.arange(
                count, count + len(block_lms)
            )
            count += len(block_lms)
        self.valleys = lms_positions[:count]

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the name (rank) of each LMS substring, and the number of distinct names."""
        lms_positions = self.valleys
        workspace = self.workspace
        unsorted = SortedSuffixes(
            lms_positions, np.broadcast_to(np.int16(0), len(lms_positions) + 1)
        )
        substring_order = self.induce(unsorted, with_prefixes=False).positions

        # The sentinel sorts first and keeps the name zero.
        names = workspace.zeros(len(lms_positions), lms_positions.dtype)
        name = 0
        previous = lms_positions[-1:]
        for block in workspace.blocks(len(substring_order) - 1):
            starts = np.concatenate(
                [previous, self._valleys_among(substring_order[1:][block])]
            )
            lms_indices = self.valley_number[starts // 2]
            sizes = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            max_lengths = np.where(sizes[:-1] == sizes[1:], sizes[1:], 0)
            differs = (
                common_prefix_lengths(self.text, starts[:-1], starts[1:], max_lengths)
                < sizes[1:]
            )
            names[lms_indices[1:]] = name + np.cumsum(differs)
            name = name + int(differs.sum())
            previous = starts[-1:]
        return names, name + 1

    def order_valleys(self, reduced: SortedSuffixes) -> SortedSuffixes:
        """Map the reduced suffix array to sorted LMS suffixes, with LCPs in this text's symbols."""
        sorted_lms = SortedSuffixes.allocate(
            len(self.valleys), len(self.text), self.workspace
        )
        sorted_lms.positions[0] = self.valleys[-1]
        for block in self.workspace.blocks(len(self.valleys) - 1):
            successors = slice(block.start + 1, block.stop + 1)
            reduced_lcp = reduced.shared[successors]
            starts = self.valleys[reduced.positions[successors]]
            left = self.valleys[reduced.positions[block] + reduced_lcp]
            right = self.valleys[reduced.positions[successors] + reduced_lcp]
            known_lcp = np.minimum(right - starts, self.cap)
            sorted_lms.positions[successors] = starts
            extra_lcp = common_prefix_lengths(
                self.text, left, right, self.cap - known_lcp
            )
            sorted_lms.shared[successors] = known_lcp + extra_lcp
        return sorted_lms

    def induce(
        self, lms_suffixes: SortedSuffixes, with_prefixes: bool
    ) -> SortedSuffixes:
        l_pass = self._sweep(lms_suffixes, upward=True, with_prefixes=with_prefixes)
        return self._sweep(
            l_pass.reversed(), upward=False, with_prefixes=with_prefixes
        ).reversed()

    def _sweep(
        self, seeds: SortedSuffixes, upward: bool, with_prefixes: bool
    ) -> SortedSuffixes:
        """Run one induction pass and return the seeds and induced suffixes in sweep order."""
        allocator = _BucketAllocator(self, upward, with_prefixes)
        lcp_inducer = _LcpInducer(self) if with_prefixes else None
        result = SortedSuffixes.allocate(allocator.size, len(self.text), self.workspace)
        with self.workspace.spill_file() as file:
            queue = ExternalPriorityQueue(allocator.size, self.workspace, file)
            self._push_seeds(queue, allocator, seeds)
            for rank, items in queue.drain():
                positions, lcp = items >> _LCP_BITS, items.astype(np.int16)
                result.positions[rank : rank + len(items)] = positions
                result.shared[rank : rank + len(items)] = lcp
                allocation = allocator.claim(positions - 1, seeds=False)
                induced = positions[allocation.chosen] - 1 << _LCP_BITS
                if lcp_inducer:
                    induced |= lcp_inducer.induce(rank, lcp, allocation)
                queue.push(allocation.ranks, induced)
                if len(induced) and allocation.ranks[0] == rank + len(items):
                    self._push_runs_ahead(
                        queue, rank + len(items), induced[: allocation.edges[1]]
                    )
        return result

    def _push_runs_ahead(
        self, queue: ExternalPriorityQueue, rank: int, items: np.ndarray
    ) -> None:
        """Push long runs of one symbol in bulk, to avoid one sweep iteration per symbol.

        `items` must be the entire next batch. Suffixes that start with equal-length runs of a
        symbol are followed by the same suffixes extended by one symbol, and so on. These are pushed
        now, and the sweep later pushes them again with identical values.
        """
        first_run = self.runs[items[0] >> _LCP_BITS]
        last_run = self.runs[items[-1] >> _LCP_BITS]
        if first_run != last_run or abs(first_run) < min(_LONG_RUN, self.cap):
            return
        positions = items >> _LCP_BITS
        steps = np.arange(
            1, 1 + min(self.workspace.block // len(items), _RUN_LOOKAHEAD)
        )
        same_symbol = (
            self.text.take(positions - steps[:, None], mode="wrap")
            == self.text[positions[0]]
        )
        step_idx, item_idx = np.logical_and.accumulate(same_symbol).nonzero()

        lcp = step_idx + abs(int(first_run))
        same_step = np.flatnonzero(step_idx[1:] == step_idx[:-1]) + 1
        min_lcp = RangeMinimumQuery(items.astype(np.int16)).of(
            item_idx[same_step - 1] + 1, item_idx[same_step] + 1
        )
        lcp[same_step] = steps[step_idx[same_step]] + min_lcp
        extended_items = positions[item_idx] - steps[
            step_idx
        ] << _LCP_BITS | np.minimum(lcp, self.cap)
        queue.push(rank + len(items) + np.arange(len(item_idx)), extended_items)

    def _push_seeds(
        self,
        queue: ExternalPriorityQueue,
        allocator: _BucketAllocator,
        seeds: SortedSuffixes,
    ) -> None:
        last_bucket = -1
        for block in self.workspace.blocks(len(seeds.positions)):
            allocation = allocator.claim(seeds.positions[block], seeds=True)
            positions = seeds.positions[block][allocation.chosen].astype(np.int64)
            lcp = seeds.shared[block][allocation.chosen]
            # At an L-type/S-type boundary, the LCP is the shorter of the two suffixes' leading runs.
            is_new_bucket = allocation.buckets != last_bucket
            bucket_starts = allocation.edges[:-1][is_new_bucket]
            neighbour_run = allocator.longest_run[allocation.buckets[is_new_bucket] - 1]
            lcp[bucket_starts] = np.minimum(
                neighbour_run, np.abs(self.runs[positions[bucket_starts]])
            )
            last_bucket = int(allocation.buckets[-1]) if len(positions) else last_bucket
            queue.push(allocation.ranks, positions << _LCP_BITS | lcp)

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[
            (self.runs.take(positions) >= 0) & (self.runs.take(positions - 1) < 0)
        ]

    def _signed_runs(self) -> np.ndarray:
        """Return each suffix's capped leading run length: negative if L-type, 0 for the sentinel."""
        runs = self.workspace.zeros(len(self.text), np.int16)
        for block in reversed(self.workspace.blocks(len(self.text) - 1)):
            symbols = self.text[block.start : block.stop + 1]
            offsets = run_offsets(symbols)
            sizes = np.diff(offsets)
            boundaries = offsets[1:-1]
            carry = int(runs[block.stop])
            signs = np.append(
                np.where(symbols[boundaries - 1] < symbols[boundaries], 1, -1),
                np.sign(carry),
            )
            ends = np.append(boundaries, len(symbols) - 1 + abs(carry))
            lengths = np.minimum(
                np.repeat(ends, sizes) - np.arange(len(symbols)), self.cap
            )
            runs[block] = (np.repeat(signs, sizes) * lengths)[:-1]
        return runs


class _RankAllocation(NamedTuple):
    """Indices and ranks of the selected suffixes, grouped by `buckets` at the offsets in `edges`."""

    chosen: np.ndarray
    ranks: np.ndarray
    buckets: np.ndarray
    edges: np.ndarray


class _BucketAllocator:
    """Allocates suffix ranks during a sweep.

    Each symbol has an odd bucket for induced suffixes, followed by an even one for seeds. Bucket
    zero holds the suffixes excluded from the sweep.
    """

    def __init__(self, level: _RecursionLevel, upward: bool, with_runs: bool):
        workspace = level.workspace
        num_buckets = 2 * level.alphabet + 1
        self._bucket_of = workspace.zeros(
            len(level.text), np.min_scalar_type(num_buckets)
        )
        self._next_rank = workspace.zeros(num_buckets + 1, np.int64)
        self.longest_run = workspace.zeros(num_buckets, np.int16)
        for block in workspace.blocks(len(level.text)):
            symbols = level.text[block].astype(np.int64)
            runs = level.runs[block]
            if upward:
                follows_l_type = np.append(level.runs[block.start - 1], runs[:-1]) < 0
                bucket = (2 * symbols + 2 - (runs < 0)) * ((runs < 0) | follows_l_type)
            else:
                bucket = 2 * (level.alphabet - symbols) - (runs > 0)
            self._bucket_of[block] = bucket
            np.add.at(self._next_rank[1:], bucket, 1)
            if with_runs:
                np.maximum.at(self.longest_run, bucket, np.abs(runs))
        self._next_rank[1] = 0
        np.cumsum(self._next_rank, out=self._next_rank)
        self.size = int(self._next_rank[-1])

    def claim(self, positions: np.ndarray, seeds: bool) -> _RankAllocation:
        """Assign the next ranks in each bucket to the seed (or induced) suffixes in `positions`."""
        buckets = self._bucket_of.take(positions)
        selected = (buckets & 1 != seeds).nonzero()[0]
        selected = selected[buckets[selected].argsort(kind="stable")]
        buckets = buckets[selected]
        offsets = run_offsets(buckets)
        buckets = buckets[offsets[:-1]].astype(np.int64)
        sizes = offsets[1:] - offsets[:-1]
        first_ranks = self._next_rank[buckets]
        self._next_rank[buckets] = first_ranks + sizes
        ranks = (first_ranks - offsets[:-1]).repeat(sizes) + np.arange(len(selected))
        return _RankAllocation(selected, ranks, buckets, offsets)


class _LcpInducer:
    """Computes the LCP values of induced suffixes.

    The LCP of adjacent suffixes in a bucket is one more than that of the two suffixes that induced
    them, which is the minimum LCP swept between those two. Earlier batches are summarised by a
    monotonic stack of minima, whose size is bounded by the LCP cap.
    """

    def __init__(self, level: _RecursionLevel):
        self._cap = level.cap
        # Per bucket: the rank after the last suffix that induced into it, or zero if there is none.
        self._since = level.workspace.zeros(2 * level.alphabet + 1, np.int64)
        # The sentinel entry at rank zero gives the first suffix in each bucket an LCP of zero.
        self._ranks = np.zeros(1, np.int64)
        self._least = np.full(1, -1, np.int16)

    def induce(
        self, first_rank: int, lcp: np.ndarray, allocation: _RankAllocation
    ) -> np.ndarray:
        stack_size = len(self._least)
        values = np.concatenate([self._least, lcp])
        stops = allocation.chosen + (stack_size + 1)
        starts = np.empty_like(stops)
        starts[1:] = stops[:-1]
        starts[allocation.edges[:-1]] = self._ranks.searchsorted(
            self._since[allocation.buckets]
        )
        self._since[allocation.buckets] = allocation.chosen[
            allocation.edges[1:] - 1
        ] + (first_rank + 1)

        minima_idx = run_offsets(np.minimum.accumulate(values[::-1])[::-1])[1:] - 1
        ranks = np.concatenate(
            [self._ranks, np.arange(first_rank, first_rank + len(lcp))]
        )
        self._ranks, self._least = ranks[minima_idx], values[minima_idx]
        return np.minimum(RangeMinimumQuery(values).of(starts, stops) + 1, self._cap)


def _position_dtype(text_size: int) -> type[np.signedinteger]:
    return np.int32 if text_size < 2**31 else np.int64

"""A compressed sequence that supports rank queries: occurrences of a symbol before a position."""

from __future__ import annotations

import numpy as np

from earnlens.llm.arrays import sizes_to_offsets


class WaveletTree:
    """A wavelet tree whose internal nodes split a symbol range and store one bit per occurrence.

    Splits are balanced by frequency, so frequent symbols have short paths and the tree uses at most
    two bits per symbol more than the sequence's entropy. All nodes share one packed bit vector.
    The alphabet must be 0..n for some n >= 1, and every symbol must occur at least once.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        alphabet_size = len(self.smaller) - 1
        self._depth = np.zeros(alphabet_size, np.uint8)
        bits, splits, starts, children = [], [], [], []

        low = np.array([0])
        high = np.array([alphabet_size])
        num_nodes = 0
        num_bits = 0
        while len(low):
            split = self._halve(low, high)
            range_deltas = np.zeros((2, alphabet_size + 1), np.int8)
            range_deltas[0, low] = range_deltas[1, split] = 1
            range_deltas[:, high] -= 1
            is_active, goes_right = np.cumsum(
                range_deltas[:, :-1], axis=1, dtype=np.int8
            ).view(bool)
            self._depth += is_active
            symbols = symbols[is_active[symbols]]
            is_right = goes_right[symbols]
            bits.append(is_right)
            splits.append(split)
            starts.append(
                num_bits + sizes_to_offsets(self.smaller[high] - self.smaller[low])[:-1]
            )
            num_nodes = num_nodes + len(low)
            num_bits = num_bits + len(symbols)

            # The next level holds all left children, then all right children. Leaves get index -1.
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            low, high = low[is_internal], high[is_internal]

        padding = np.zeros(64 - num_bits % 64, bool)
        self._words = np.packbits(
            np.concatenate([*bits, padding]), bitorder="little"
        ).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()

        # Offsets that map a count of zeros or ones to a position in the child (a rank, for a leaf).
        node_starts = np.concatenate(starts)
        ones = self._ones_before(node_starts)
        counts_before_node = np.column_stack([node_starts - ones, ones]).ravel()
        self._shift = np.append(node_starts, 0)[self._child] - counts_before_node

    @property
    def stored_bits(self) -> int:
        return 64 * len(self._words)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each of `positions[:, i]`."""
        # Sort by descending depth so that the queries still active are always a prefix.
        order = np.argsort(~self._depth[symbols], kind="stable")
        symbols = symbols[order]
        cursors = positions.take(order, axis=1)
        finished_by_depth = np.cumsum(np.bincount(self._depth[symbols]))
        node = np.zeros(len(symbols), np.int64)
        for num_active in len(symbols) - finished_by_depth[:-1]:
            node = node[:num_active]
            active = cursors[:, :num_active]
            is_right = symbols[:num_active] >= self._split[node]
            ones = self._ones_before(active)
            branch = 2 * node + is_right
            np.add(
                active - ones + is_right * (2 * ones - active),
                self._shift[branch],
                out=active,
            )
            node = self._child[branch]
        ranks = np.empty_like(cursors)
        ranks[:, order] = cursors
        return ranks

    def _halve(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the split point that best balances the occurrences in each symbol range."""
        twice_midpoint = self.smaller[low] + self.smaller[high]
        split = np.searchsorted(self.smaller, twice_midpoint // 2)
        split -= self.smaller[split] + self.smaller[split - 1] > twice_midpoint
        return split.clip(low + 1, high - 1)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before_word.take(word_index) + np.bitwise_count(
            self._words.take(word_index) & mask
        )

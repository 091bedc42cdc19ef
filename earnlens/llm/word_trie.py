"""Batch BPE encoding that uses a trie to process each shared prefix only once.

Removing the last token of an encoding leaves the encoding of the shorter string, so storing the
last token of each prefix is enough to encode every word in a trie. That token is the only suffix of
the prefix that BPE would keep separate from the preceding token (Berglund and van der Merwe, 2023).
A depth-first traversal keeps the states of all shorter prefixes on its stack.
"""

from __future__ import annotations

import math
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earnlens.llm.arrays import (
    common_prefix_lengths,
    enumerate_segments,
    sizes_to_offsets,
)
from earnlens.llm.batches import TextBatch
from earnlens.llm.vocabulary import Vocabulary

_NO_TOKEN = -1
# The token pair cache is cleared once it exceeds this many entries.
_PAIR_CACHE_SIZE = 2**19


class WordTrie(NamedTuple):
    """A trie stored as its nodes in depth-first order, plus the terminal node of each word.

    A node's parent is the nearest preceding node that is one level up. The root is omitted.
    """

    depths: np.ndarray
    labels: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordTrie:
        """Build a trie from distinct words, sorted so that each branches off its predecessor."""
        order = pc.sort_indices(words)
        data, offsets = TextBatch.of(words.take(order))
        starts, sizes = offsets[:-1], np.diff(offsets)
        prefix_lengths = np.zeros(len(words), np.int64)
        prefix_lengths[1:] = common_prefix_lengths(
            data, starts[:-1], starts[1:], np.minimum(sizes[:-1], sizes[1:])
        )

        word_ids, index_in_suffix = enumerate_segments(sizes - prefix_lengths)
        parent_depths = prefix_lengths[word_ids] + index_in_suffix
        word_nodes = np.empty(len(words), np.int64)
        word_nodes[order.to_numpy()] = np.cumsum(sizes - prefix_lengths) - 1
        return cls(
            (parent_depths + 1).astype(np.int32),
            data[starts[word_ids] + parent_depths],
            word_nodes,
        )


class _SuffixState:
    """Automaton state: the longest suffix of the input so far that is a prefix of some token."""

    __slots__ = ("spelling", "tokens", "after")

    def __init__(self, suffix: bytes, tokens: list[tuple[int, int, dict[int, bool]]]):
        self.spelling = suffix
        # Tokens that end here, longest first: (ID, length, compatibility cache by previous token).
        self.tokens = tokens
        self.after: dict[int, _SuffixState] = {}


class WordEncoder:
    """BPE word encoder that caches suffix states and token pair compatibility across calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._rank_of_pair = {
            merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)
        }
        # The merge (rank, left, right) that produces each token. Tokens whose bytes BPE would
        # split differently are unreachable and omitted.
        self._made = dict.fromkeys(vocabulary.byte_tokens(), (-1, _NO_TOKEN, _NO_TOKEN))
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made[merged] = (rank, left, right)

        self._token_of = {vocabulary.spellings[token]: token for token in self._made}
        self._token_starts = {
            token_bytes[:size]
            for token_bytes in self._token_of
            for size in range(1, len(token_bytes) + 1)
        }
        self._reserved = vocabulary.reserved
        self._endings: dict[bytes, _SuffixState] = {}
        self._follows: dict[int, dict[int, bool]] = {}

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word. Words must be distinct, non-empty byte strings."""
        if sum(map(len, self._follows.values())) > _PAIR_CACHE_SIZE:
            self._endings, self._follows = {}, {}
        trie = WordTrie.of(words)
        last_tokens, backpointers = self._last_tokens(trie)

        nodes = trie.word_nodes
        word_ids = np.arange(len(words))
        tokens = last_tokens[nodes]
        nodes = backpointers[nodes]
        for token_bytes, token in self._reserved.items():
            is_reserved = pc.equal(words, token_bytes).to_numpy(zero_copy_only=False)
            tokens[is_reserved], nodes[is_reserved] = token, -1

        # Backtrack through all words at once, from the last token to the first.
        token_counts = np.zeros(len(words), np.int64)
        steps = []
        while len(word_ids):
            steps.append((word_ids, tokens))
            token_counts[word_ids] += 1
            word_ids = word_ids[nodes >= 0]
            nodes = nodes[nodes >= 0]
            tokens = last_tokens[nodes]
            nodes = backpointers[nodes]
        offsets = sizes_to_offsets(token_counts)
        token_ids = np.empty(offsets[-1], np.int32)
        for offset_from_end, (word_ids, tokens) in enumerate(steps, 1):
            token_ids[offsets[word_ids + 1] - offset_from_end] = tokens
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)

    def _last_tokens(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of each node's prefix and a backpointer to the node before it."""
        height = int(trie.depths.max(initial=0)) + 1
        state_stack = [self._ending(b"")] * height
        token_stack = [_NO_TOKEN] * height
        node_stack = [-1] * height
        last_tokens, backpointers = array("i"), array("i")
        for node, (depth, byte) in enumerate(
            zip(trie.depths.data, trie.labels.tobytes())
        ):
            parent_state = state_stack[depth - 1]
            state = parent_state.after.get(byte)
            if state is None:
                state = parent_state.after[byte] = self._ending(
                    parent_state.spelling + bytes([byte])
                )
            for token, size, pair_cache in state.tokens:
                previous_token = token_stack[depth - size]
                is_compatible = pair_cache.get(previous_token)
                if is_compatible is None:
                    is_compatible = pair_cache[previous_token] = self._stay_apart(
                        previous_token, token
                    )
                if is_compatible:
                    break
            state_stack[depth], token_stack[depth], node_stack[depth] = (
                state,
                token,
                node,
            )
            last_tokens.append(token)
            backpointers.append(node_stack[depth - size])
        return np.asarray(last_tokens), np.asarray(backpointers)

    def _ending(self, suffix: bytes) -> _SuffixState:
        while suffix and suffix not in self._token_starts:
            suffix = suffix[1:]
        if suffix not in self._endings:
            tokens = [
                (token, size, self._follows.setdefault(token, {_NO_TOKEN: True}))
                for size in range(len(suffix), 0, -1)
                if (token := self._token_of.get(suffix[-size:])) is not None
            ]
            self._endings[suffix] = _SuffixState(suffix, tokens)
        return self._endings[suffix]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked before `rank_limit` crosses the two tokens' boundary.

        Undoes the tokens' merges, latest first, and checks the pair at the boundary after each
        step. Merges of equal rank apply left to right, so a merge across the boundary wins a tie
        only against the right token's merge.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made[left]
            right_rank, right_head, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

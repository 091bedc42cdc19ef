"""Hamming distance search over bit-sliced fingerprints.

A block is 64 fingerprints transposed into bit planes: word `p` holds bit `p` of each. A single XOR
compares one query bit against the whole block, and all 64 distances are accumulated in parallel in
bit-sliced counters, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from earnlens.llm.arrays import enumerate_segments, sizes_to_offsets, split_by_weight

BITS = LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_PRUNE_CHECK_INTERVAL = 8
_BLOCKS_PER_BATCH = 2**14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that row `p` holds bit `p` of each, with one word per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_hamming_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs `(i, j)` whose Hamming distance is at most `radius`.

    Row `i` is compared with the rows from `starts[i]` up to, but excluding, `stops[i]`.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for chunk in split_by_weight(sizes_to_offsets(block_counts), _BLOCKS_PER_BATCH):
        query, block_offset = enumerate_segments(block_counts[chunk])
        query += chunk.start
        block = starts[query] // LANES + block_offset
        first_row = block * LANES
        out_of_range = ~_lane_mask_from(starts[query] - first_row) | _lane_mask_from(
            stops[query] - first_row
        )
        candidates, match_masks = _find_matching_lanes(
            planes, block, fingerprints[query], out_of_range, radius
        )
        match_index, lane = unpack_bits(match_masks).nonzero()
        yield query[candidates[match_index]], first_row[candidates[match_index]] + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        _ALL_LANES_MASK << first_lane.clip(0, LANES - 1).astype(np.uint64),
        0,
    )


def _find_matching_lanes(
    planes: np.ndarray,
    block: np.ndarray,
    query: np.ndarray,
    rejected: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of unpruned query-block comparisons and masks of their matching lanes."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(block), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active = np.arange(len(block))

    for plane in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[p][block] ^ -(query >> p & 1) for p in (plane, plane + 1)
        )
        # A carry-save adder adds both planes to the lowest counter bit; only its carry propagates.
        half_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | half_sum & counters[0]
        counters[0] ^= half_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        rejected = rejected | carry

        if (plane + 2) % _PRUNE_CHECK_INTERVAL == 0:
            remaining = np.flatnonzero(rejected != _ALL_LANES_MASK)
            state = (active, block, query, rejected, *counters)
            active, block, query, rejected, *counters = (
                values[remaining] for values in state
            )
    return active, ~rejected

"""Bit-sliced Hamming comparison: one machine word holds the same bit of 64 fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from chatsieve.llm.words import concat_ranges

LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``i`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, bits: Sequence[int], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < stops[i]`` whose Hamming distance over ``bits`` is at most ``radius``.

    Each fingerprint is compared with one block of candidates at a time. The block's 64 distances are
    held in vertical counters, biased to overflow at ``radius + 1``. A carry-save adder accumulates
    two planes per step, and the block is pruned once all its lanes have overflowed.
    """
    planes = to_bit_planes(fingerprints)
    query = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_block = (query + 1) // LANES
    n_blocks = (stops[query] - 1) // LANES - first_block + 1
    query, block = np.repeat(query, n_blocks), concat_ranges(first_block, n_blocks)

    def get_prefix_mask(position: np.ndarray) -> np.ndarray:
        return _LOW_LANE_MASKS[np.clip(position - block * LANES, 0, LANES)]

    def get_diff_mask(bit: int) -> np.ndarray:
        return planes[bit, block] ^ (((fingerprints[query] >> bit) & 1) * _ALL_LANES)

    match_mask = get_prefix_mask(stops[query]) & ~get_prefix_mask(query + 1)
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counters = np.array(
        [
            np.full(len(query), _ALL_LANES * (bias >> bit_pos & 1))
            for bit_pos in range(counter_width)
        ]
    )
    for step in range(0, len(bits), 2):
        diff_a = get_diff_mask(bits[step])
        diff_b = get_diff_mask(bits[step + 1]) if step + 1 < len(bits) else np.uint64(0)
        carry = (diff_a & diff_b) | (counters[0] & (diff_a ^ diff_b))
        counters[0] ^= diff_a ^ diff_b
        for bit_pos in range(1, counter_width):
            counters[bit_pos], carry = (
                counters[bit_pos] ^ carry,
                counters[bit_pos] & carry,
            )
        match_mask &= ~carry
        if not match_mask.all():
            active = np.flatnonzero(match_mask)
            query, block, match_mask, counters = (
                query[active],
                block[active],
                match_mask[active],
                counters[:, active],
            )
        if not len(query):
            break
    pair, lane = np.nonzero(_unpack_bits(match_mask))
    return query[pair], block[pair] * LANES + lane

"""Vectorised MurmurHash3 (x86, 32-bit, seed 0) for Arrow string arrays.

Spark's ``hash`` and ``HashingTF`` hard-code seed 42, and neither produces the sign that signed
feature hashing needs for compatibility with other tools.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (32 - bits))


def _scramble(words: np.ndarray) -> np.ndarray:
    return _rotate_left(words * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)


def murmur3(strings: pa.Array) -> np.ndarray:
    """Return the hash of each string's UTF-8 bytes as a signed integer."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = bytes(data_buffer or b"") + bytes(4)
    words = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))

    state = np.zeros(len(strings), np.uint32)
    active_rows = np.flatnonzero(lengths >= 4)
    byte_offset = 0
    while len(active_rows):
        mixed = state[active_rows] ^ _scramble(words[starts[active_rows] + byte_offset])
        state[active_rows] = _rotate_left(mixed, 13) * np.uint32(5) + np.uint32(
            0xE6546B64
        )
        byte_offset += 4
        active_rows = active_rows[lengths[active_rows] >= byte_offset + 4]

    tail_lengths = lengths % 4
    state ^= _scramble(
        words[starts + lengths - tail_lengths]
        & ((1 << 8 * tail_lengths) - 1).astype(np.uint32)
    )
    state ^= lengths.astype(np.uint32)
    state = (state ^ (state >> 16)) * np.uint32(0x85EBCA6B)
    state = (state ^ (state >> 13)) * np.uint32(0xC2B2AE35)
    return (state ^ (state >> 16)).view(np.int32).astype(np.int64)

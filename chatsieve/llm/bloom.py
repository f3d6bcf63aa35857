"""Distributed Bloom filters for duplicate detection and membership tests on a table of hashes.

The duplicate filter tracks which bits were set once and which at least twice. It scales with the table
and is partitioned into segments across the executors. Only the bits set at least twice are needed
afterwards. These are sparse, so they are folded into a much smaller bitmap, which is broadcast. The
membership filter is built the same way, but retains every set bit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.corpus import (
    PAYLOAD_SCHEMA,
    shuffle_and_apply,
    build_payload_batch,
    broadcast_model,
)
from chatsieve.llm.words import group_start_mask, xxh64_avalanche

N_PROBES = 3
BITS_PER_ROW = 64
FOLDED_BITS_PER_ROW = 8
MAX_FILTER_BYTES = 256 * 1024 * 1024

_MIN_SEGMENTS = 256
_MAX_SEGMENT_BITS = 1 << 26
_ROW_BATCH_SIZE = 500_000


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate the hashes of consecutive batches to produce fewer, larger shuffle payloads."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        if sum(map(len, buffer)) >= _ROW_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class _FilterLayout:
    """A filter split into equal-sized segments, each merged by one task. Each probe has its own bit range."""

    n_segments: int
    segment_bits: int
    folded_bytes: int

    @classmethod
    def for_rows(cls, n_rows: int, max_bytes: int) -> _FilterLayout:
        n_bits = max(n_rows, 1) * BITS_PER_ROW
        n_segments = max(math.ceil(n_bits / _MAX_SEGMENT_BITS), _MIN_SEGMENTS)
        n_bytes = min(n_rows * FOLDED_BITS_PER_ROW // 8, max_bytes)
        return cls(
            n_segments, math.ceil(n_bits / n_segments), max(n_bytes // n_segments, 1)
        )

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's bit positions in the full filter, one row per probe."""
        bits_per_probe = self.segment_bits * self.n_segments // N_PROBES
        probes = np.arange(N_PROBES, dtype=np.uint64)[:, None]
        return (
            xxh64_avalanche(hashes.view(np.uint64) + probes) % bits_per_probe
            + probes * bits_per_probe
        ).astype(np.int64)

    def mark(
        self, min_count: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's partial filter in sparse form, flagging bits set at least ``min_count`` times."""
        for hashes in _coalesce_batches(batches):
            bits, counts = np.unique(self.locate(hashes), return_counts=True)
            segments, offsets = np.divmod(bits, self.segment_bits)
            segment_starts = np.flatnonzero(group_start_mask(segments))
            encoded_bits = np.split(
                (2 * offsets + (counts >= min_count)).astype(np.uint32),
                segment_starts[1:],
            )
            yield build_payload_batch(
                segments[segment_starts], [part.tobytes() for part in encoded_bits]
            )

    def merge(
        self, segment: int, payloads: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a segment's payloads into a folded bitmap of bits that are flagged or occur in several payloads."""
        seen = np.zeros(self.segment_bits, bool)
        repeated = np.zeros(8 * self.folded_bytes, bool)
        for payload in payloads:
            offsets, flags = np.divmod(np.frombuffer(payload, np.uint32), 2)
            repeated[offsets[seen[offsets] | (flags == 1)] % len(repeated)] = True
            seen[offsets] = True
        yield build_payload_batch(
            [segment], [np.packbits(repeated, bitorder="little").tobytes()]
        )

    def all_set_twice(self, bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        segments, offsets = np.divmod(self.locate(hashes), self.segment_bits)
        return (
            bitmap[segments, offsets // 8 % self.folded_bytes] >> offsets % 8 & 1
        ).all(axis=0)


def _build_filter(
    hashes: DataFrame, min_count: int, max_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    layout = _FilterLayout.for_rows(hashes.count(), max_bytes)
    partial_filters = hashes.mapInArrow(partial(layout.mark, min_count), PAYLOAD_SCHEMA)
    bitmap = np.zeros((layout.n_segments, layout.folded_bytes), np.uint8)
    for segment, packed in shuffle_and_apply(
        partial_filters, layout.merge, PAYLOAD_SCHEMA
    ).collect():
        bitmap[segment] = np.frombuffer(packed, np.uint8)
    get_bitmap = broadcast_model(hashes.sparkSession, bitmap)
    return lambda values: pa.array(
        layout.all_set_twice(get_bitmap(), values.to_numpy())
    )


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a Bloom filter from one column of 64-bit hashes and return a UDF that flags possible duplicates.

    The broadcast uses one byte per row, up to ``max_bytes``. Beyond that limit the false positive
    rate increases, but there are never false negatives.
    """
    predicate = _build_filter(hashes, 2, max_bytes)

    def may_repeat(values: pa.Array) -> pa.Array:
        return predicate(values)

    return F.arrow_udf(may_repeat, "boolean")


def build_membership_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a Bloom filter from one column of 64-bit hashes and return a UDF that tests membership.

    There are no false negatives. The false positive rate is about 3% at one byte per row, and
    increases once ``max_bytes`` is reached.
    """
    predicate = _build_filter(hashes, 1, max_bytes)

    def might_contain(values: pa.Array) -> pa.Array:
        return predicate(values)

    return F.arrow_udf(might_contain, "boolean")

"""Tree aggregation for iterative numerical methods: each pass sums a fixed-size result over all vectors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatsieve.sources import scratch

Totals = list[np.ndarray]

# Approximate number of partial sums merged by each task.
FAN_IN = 16
# Partial sums are merged on the executors until only one remains or their total size is within this limit.
MAX_FETCHED_BYTES = 64 * 1024 * 1024
# Batches are split into chunks of about this size for serialisation.
PACKED_BYTES = 4 * 1024 * 1024

_PACKED = "_packed_batch"
# Parquet's defaults are tuned for small values and would make a reader buffer a hundred batches at once.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2 * PACKED_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def stage_batches(frame: DataFrame) -> DataFrame:
    """Materialise the rows as serialised Arrow batches to avoid row-by-row conversion on every pass.

    Compression is done by Arrow rather than Parquet, so the batches stay compressed in the JVM.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            rows_per_chunk = max(
                batch.num_rows * PACKED_BYTES // max(batch.nbytes, 1), 1
            )
            for offset in range(0, batch.num_rows, rows_per_chunk):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(offset, rows_per_chunk))
                yield pa.record_batch({_PACKED: [sink.getvalue().to_pybytes()]})

    return scratch.materialize(
        frame.mapInArrow(serialize_batches, f"{_PACKED} binary"),
        options=_PACKED_WRITE_OPTIONS,
    )


def iter_row_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a task's non-empty record batches, deserialising any written by ``stage_batches``."""
    for batch in batches:
        if batch.schema.names == [_PACKED]:
            for payload in batch[_PACKED]:
                # The copy made by as_py() ensures that the numeric buffers are memory-aligned.
                yield from pa.ipc.open_stream(
                    payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
                )
        elif batch.num_rows:
            yield batch


def _sum_totals(partial_sums: Iterable[Totals]) -> Totals | None:
    total = None
    for partial_sum in partial_sums:
        total = (
            partial_sum
            if total is None
            else [left + right for left, right in zip(total, partial_sum)]
        )
    return total


def _serialize_totals(total: Totals | None) -> Iterator[pa.RecordBatch]:
    if total is not None:
        yield pa.record_batch({"total": [pickle.dumps(total)]})


def _deserialize_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[Totals]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["total"]
    )


def sum_over_batches(
    frame: DataFrame,
    partial: Callable[[pa.RecordBatch, Any], Totals],
    parameters: Any,
    fan_in: int = FAN_IN,
) -> Totals | None:
    """Sum ``partial(batch, parameters)`` over all Arrow batches. Return None if there are no rows.

    Each task emits one partial sum, and these are merged by tree aggregation, so memory use depends on
    the model size but not on the number of rows or partitions. ``parameters`` is broadcast for the pass,
    and each partial sum is assumed to be about the same size.
    """
    max_collected_sums = min(
        max(MAX_FETCHED_BYTES // len(pickle.dumps(parameters)), 1), fan_in
    )
    params_bc = frame.sparkSession.sparkContext.broadcast(parameters)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_totals(
            _sum_totals(
                partial(batch, params_bc.value) for batch in iter_row_batches(batches)
            )
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_totals(_sum_totals(_deserialize_totals(batches)))

    try:
        sums, n_sums = (
            frame.mapInArrow(sum_partition, "total binary"),
            frame.rdd.getNumPartitions(),
        )
        while n_sums > max_collected_sums:
            n_sums = math.ceil(n_sums / fan_in)
            sums = sums.repartition(n_sums).mapInArrow(merge_sums, "total binary")
        return _sum_totals(_deserialize_totals(sums.toArrow().to_batches()))
    finally:
        params_bc.destroy()

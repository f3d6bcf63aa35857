"""The Gram matrix A'A of a tall matrix A with few non-zeros per row, computed in a single pass.

Its size depends on the vocabulary, not on the row count. It is symmetric, so only the lower triangle
is stored, in bands of rows that end at the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from chatsieve.functions.blocks import SparseBlock, as_block
from chatsieve.operators.passes import iter_row_batches
from chatsieve.operators.vectorizer import FeatureMatrix

# With this many features, the lower triangle takes 110 MB per task.
MAX_WIDTH = 5120
# A row's cost is quadratic in its entries. Above this entry-weighted mean row length, multiple passes are cheaper.
MAX_ROW_ENTRIES = 300

_BAND_ROWS = 256
_BAND_SCHEMA = "first bigint, cells binary, sums binary"


class GramMatrix:
    """The dot product of every pair of feature columns."""

    def __init__(self, width: int) -> None:
        row_lengths = np.minimum(
            (np.arange(width) // _BAND_ROWS + 1) * _BAND_ROWS, width
        )
        self._width = width
        self._starts = np.append(0, np.cumsum(row_lengths))
        self._sums = np.zeros(self._starts[-1])

    @classmethod
    def of(cls, matrix: FeatureMatrix) -> GramMatrix:
        """Compute a partial Gram matrix per partition, then shuffle by band and sum the results."""
        width = matrix.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = cls(width)
            for batch in iter_row_batches(batches):
                total._add_rows(as_block(batch["vector"]))
            return total._packed()

        def merge_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return cls._merged(batches, width)._packed()

        partial_sums = matrix.rows.select("vector").mapInArrow(
            sum_partition, _BAND_SCHEMA
        )
        n_tasks = min(
            width // _BAND_ROWS + 1,
            partial_sums.sparkSession.sparkContext.defaultParallelism,
        )
        bands = partial_sums.repartition(n_tasks, "first").mapInArrow(
            merge_bands, _BAND_SCHEMA
        )
        return cls._merged(bands.toArrow().to_batches(), width)

    def times(self, block: np.ndarray) -> np.ndarray:
        """Multiply A'A by a dense matrix."""
        product = np.zeros_like(block)
        for start, band in self._bands().items():
            stop = band.shape[1]
            product[start:stop] += (
                band @ block[:stop] - band.diagonal(start)[:, None] * block[start:stop]
            )
            product[:stop] += band.T @ block[start:stop]
        return product

    def _bands(self) -> dict[int, np.ndarray]:
        bounds = (
            (start, min(start + _BAND_ROWS, self._width))
            for start in range(0, self._width, _BAND_ROWS)
        )
        return {
            start: self._sums[self._starts[start] : self._starts[stop]].reshape(
                -1, stop
            )
            for start, stop in bounds
        }

    def _add_rows(self, rows: SparseBlock) -> None:
        for lower_indices, higher_indices, products in rows.entry_pairs():
            np.add.at(
                self._sums, self._starts[higher_indices] + lower_indices, products
            )

    def _packed(self) -> Iterator[pa.RecordBatch]:
        for start, band in self._bands().items():
            indices = np.flatnonzero(band != 0).astype(np.int32)
            if len(indices):
                sums = band.take(indices)
                yield pa.record_batch(
                    {
                        "first": [start],
                        "cells": [indices.tobytes()],
                        "sums": [sums.tobytes()],
                    }
                )

    @classmethod
    def _merged(cls, batches: Iterable[pa.RecordBatch], width: int) -> GramMatrix:
        total = cls(width)
        for batch in batches:
            for start, indices, sums in zip(*batch.columns):
                band = total._sums[total._starts[start.as_py()] :]
                np.add.at(
                    band,
                    np.frombuffer(indices.as_py(), np.int32),
                    np.frombuffer(sums.as_py()),
                )
        return total


def should_use_gram(matrix: FeatureMatrix) -> bool:
    """Return whether the matrix has few enough features and non-zeros per row for a ``GramMatrix``."""
    if matrix.width > MAX_WIDTH:
        return False
    row_length = F.size("vector.indices")
    n_entries, n_pairs = matrix.rows.agg(
        F.sum(row_length), F.sum(F.pow(row_length, 2))
    ).first()
    return bool(n_entries) and n_pairs <= MAX_ROW_ENTRIES * n_entries

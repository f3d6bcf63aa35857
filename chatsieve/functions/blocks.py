"""Sparse and dense NumPy views of Arrow vector batches, for linear algebra within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Compute matrix products in chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_ROW_BATCH_SIZE = 100
# In sparse-sparse products, densifying is cheaper for features in more than this fraction of rows.
_COMMON_FEATURE_RATIO = 0.025
_MAX_COMMON_CELLS = 1 << 22


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _iter_row_batches(n_rows: int, batch_size: int) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + batch_size, n_rows))
        for start in range(0, n_rows, batch_size)
    )


@dataclass(frozen=True)
class SparseBlock:
    """CSR matrix: row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_entries(
        cls,
        n_rows: int,
        n_cols: int,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> SparseBlock:
        """Build a block from COO entries, summing duplicates and dropping zeros."""
        flat_indices, inverse = np.unique(rows * n_cols + columns, return_inverse=True)
        sums = np.bincount(inverse, values, len(flat_indices)).astype(float)
        rows, columns = np.divmod(flat_indices[sums != 0], max(n_cols, 1))
        return cls(
            np.searchsorted(rows, np.arange(n_rows + 1)), columns, sums[sums != 0]
        )

    def to_arrow(self) -> pa.StructArray:
        offsets = pa.array(self.offsets, pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (self.indices, self.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_entries(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseBlock:
        lengths = self.row_entries()[rows]
        entries = _concat_ranges(self.offsets[rows], lengths)
        return SparseBlock(
            np.append(0, np.cumsum(lengths)),
            self.indices[entries],
            self.values[entries],
        )

    def single(self) -> SparseBlock:
        """Return the block with its values cast to float32."""
        return SparseBlock(self.offsets, self.indices, self.values.astype(np.float32))

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def sq_norms(self) -> np.ndarray:
        rows = self.per_entry(np.arange(len(self)))
        return np.bincount(rows, self.values**2, len(self)).astype(float)

    def to_unit_length(self) -> SparseBlock:
        norms = self.per_entry(np.sqrt(self.sq_norms()))
        return SparseBlock(self.offsets, self.indices, self.values / norms)

    def used_features(self) -> np.ndarray:
        return np.unique(self.indices)

    def on_features(self, features: np.ndarray) -> SparseBlock:
        """Select the given sorted features and reindex them by position in ``features``."""
        is_selected = np.isin(self.indices, features)
        offsets = np.concatenate([[0], np.cumsum(is_selected)])[self.offsets]
        return SparseBlock(
            offsets,
            np.searchsorted(features, self.indices[is_selected]),
            self.values[is_selected],
        )

    def transposed(self, n_cols: int) -> SparseBlock:
        order = np.argsort(self.indices)
        offsets = np.searchsorted(self.indices[order], np.arange(n_cols + 1))
        return SparseBlock(
            offsets, self.per_entry(np.arange(len(self)))[order], self.values[order]
        )

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of stored entries."""
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros(
            (len(self), matrix.shape[1]), np.result_type(self.values, matrix)
        )
        lengths = np.diff(self.offsets)
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            batch_size = 1 + _CHUNK_SIZE // max(int(length) * matrix.shape[1], 1)
            for start in range(0, len(same_length_rows), batch_size):
                rows = same_length_rows[start : start + batch_size]
                entries = self.offsets[rows, None] + np.arange(length)
                matrix_rows = matrix.take(self.indices[entries], axis=0)
                product[rows] = (self.values[entries][:, None, :] @ matrix_rows)[:, 0]
        return product

    def dots_with(self, other: SparseBlock, n_cols: int) -> Iterator[np.ndarray]:
        """Yield the dot products with every row of ``other``, one batch of rows at a time.

        Only common features are densified. Rare features use an inverted index of ``other``.
        """
        inverted_index = other.transposed(n_cols)
        feature_nnz = np.diff(inverted_index.offsets)
        top_features = np.argsort(-feature_nnz, kind="stable")[
            : _MAX_COMMON_CELLS // len(other)
        ]
        common_features = np.sort(
            top_features[feature_nnz[top_features] > _COMMON_FEATURE_RATIO * len(other)]
        )
        feature_nnz[common_features] = 0
        left_common = self.on_features(common_features)
        right_dense = inverted_index.dense(common_features, len(other))
        entry_rows = self.per_entry(np.arange(len(self)))
        for rows in _iter_row_batches(
            len(self), 1 + _CHUNK_SIZE // max(len(other), len(common_features))
        ):
            dots = left_common.dense(rows, len(common_features)) @ right_dense
            left_idx = slice(self.offsets[rows[0]], self.offsets[rows[-1] + 1])
            counts = feature_nnz[self.indices[left_idx]]
            right_idx = _concat_ranges(
                inverted_index.offsets[self.indices[left_idx]], counts
            )
            flat_indices = (
                np.repeat((entry_rows[left_idx] - rows[0]) * len(other), counts)
                + inverted_index.indices[right_idx]
            )
            np.add.at(
                dots.reshape(-1),
                flat_indices,
                np.repeat(self.values[left_idx], counts)
                * inverted_index.values[right_idx],
            )
            yield dots

    def entry_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield both indices and the product for each pair of entries in a row, including self-pairs.

        No chunk has more entries than the block itself, regardless of row length.
        """
        n_remaining = self.per_entry(self.offsets[1:]) - np.arange(len(self.indices))
        order = np.argsort(-n_remaining, kind="stable")
        indices = self.indices[order]
        values = self.values[order]
        for shift, n in enumerate(
            len(order) - np.cumsum(np.bincount(n_remaining))[:-1]
        ):
            yield indices[:n], self.indices[shift:].take(order[:n]), values[
                :n
            ] * self.values[shift:].take(order[:n])

    def scaled(self, weights: np.ndarray) -> SparseBlock:
        return SparseBlock(
            self.offsets, self.indices, self.values * self.per_entry(weights)
        )

    def group_sums(
        self, labels: np.ndarray, weights: np.ndarray | None, k: int, n_cols: int
    ) -> np.ndarray:
        """Sum the rows by label (0 to k - 1), with optional row weights."""
        flat_indices = self.per_entry(labels * n_cols) + self.indices
        sums = np.bincount(
            flat_indices,
            (self if weights is None else self.scaled(weights)).values,
            k * n_cols,
        )
        return sums.astype(float, copy=False).reshape(k, n_cols)

    def dense(self, rows: np.ndarray, n_cols: int) -> np.ndarray:
        """Return the given rows as a dense matrix."""
        lengths = np.diff(self.offsets)[rows]
        entries = _concat_ranges(self.offsets[rows], lengths)
        dense = np.zeros((len(rows), n_cols))
        dense[np.repeat(np.arange(len(rows)), lengths), self.indices[entries]] = (
            self.values[entries]
        )
        return dense


@dataclass(frozen=True)
class DenseBlock:
    """Dense matrix implementing the subset of the ``SparseBlock`` interface used for clustering."""

    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def to_arrow(self) -> pa.ListArray:
        offsets = pa.array(np.arange(len(self) + 1) * self.rows.shape[1], pa.int32())
        return pa.ListArray.from_arrays(offsets, self.rows.ravel())

    def row_entries(self) -> np.ndarray:
        return np.full(len(self), self.rows.shape[1])

    def take(self, rows: np.ndarray) -> DenseBlock:
        return DenseBlock(self.rows[rows])

    def single(self) -> DenseBlock:
        return DenseBlock(self.rows.astype(np.float32))

    def sq_norms(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.rows, self.rows)

    def used_features(self) -> np.ndarray:
        return np.arange(self.rows.shape[1])

    def on_features(self, features: np.ndarray) -> DenseBlock:
        return DenseBlock(self.rows[:, features])

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        return self.rows @ matrix

    def dots_with(self, other: DenseBlock, n_cols: int) -> Iterator[np.ndarray]:
        return (
            self.rows[rows] @ other.rows.T
            for rows in _iter_row_batches(len(self), _ROW_BATCH_SIZE)
        )

    def scaled(self, weights: np.ndarray) -> DenseBlock:
        return DenseBlock(self.rows * weights[:, None])

    def group_sums(
        self, labels: np.ndarray, weights: np.ndarray | None, k: int, n_cols: int
    ) -> np.ndarray:
        return (labels == np.arange(k)[:, None]) @ (
            self if weights is None else self.scaled(weights)
        ).rows

    def dense(self, rows: np.ndarray, n_cols: int) -> np.ndarray:
        return self.rows[rows]


Block = SparseBlock | DenseBlock


def as_block(vectors: pa.Array) -> Block:
    """Wrap a non-empty Arrow array of struct<indices, values> or array<double> as a block."""
    if not pa.types.is_struct(vectors.type):
        return DenseBlock(vectors.flatten().to_numpy().reshape(len(vectors), -1))
    indices, values = vectors.flatten()
    offsets = indices.offsets.to_numpy().astype(np.int64)
    return SparseBlock(
        offsets - offsets[0], indices.flatten().to_numpy(), values.flatten().to_numpy()
    )


def find_nearest_rows(block: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest candidate and the squared distance to it.

    Rows are densified in small batches, and only on the features that the candidates use.
    """
    features = candidates.used_features()
    sq_norms = block.sq_norms()
    block, candidates = block.on_features(features), candidates.on_features(features)
    dense_batches = (
        candidates.dense(rows, len(features))
        for rows in _iter_row_batches(len(candidates), _ROW_BATCH_SIZE)
    )
    candidate_sq_norms = np.concatenate(
        [(batch**2).sum(axis=1) for batch in dense_batches]
    )
    labels, min_partial_distances = [], []
    for partial_distances in block.dots_with(candidates, len(features)):
        partial_distances *= -2
        partial_distances += candidate_sq_norms
        labels.append(partial_distances.argmin(axis=1))
        min_partial_distances.append(
            partial_distances[np.arange(len(partial_distances)), labels[-1]]
        )
    return np.concatenate(labels), sq_norms + np.concatenate(min_partial_distances)

"""Truncated SVD and PCA of a tall sparse matrix.

Both need the leading eigenvectors of a features-by-features matrix, which need not be materialised.
Block Krylov iteration (Musco and Musco, 2015) only multiplies it by a thin block of directions, taking
one pass over the vectors per iteration and a few passes in total. Spark ML would instead build the
dense square matrix in every task, or make one pass per direction.

For PCA of short texts with a small vocabulary, the Gram matrix is computed in one pass and reused.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.functions import vectors
from chatsieve.functions.blocks import as_block
from chatsieve.operators import gram
from chatsieve.operators.matrix import compute_feature_totals
from chatsieve.operators.passes import sum_over_batches
from chatsieve.operators.vectorizer import FeatureMatrix, Vectorizer

SEED = 42
SVD_COMPONENTS = 100
PCA_COMPONENTS = 50
PCA_AXES = 3
TOP_TERMS = 5

# Maximum number of cells in a block of directions, which every task receives and returns (256 MB).
MAX_BLOCK_CELLS = 32_000_000
# Fitting raises an error if it has not converged after this many passes.
MAX_PASSES = 40

_OVERSAMPLES = 28
_MAX_EXACT_WIDTH = 400
_NOISE_TOLERANCE = 1e-10
# Relative residual tolerances for the ten leading eigenpairs and for the rest. An eigenvalue's error
# is bounded by the residual, and is usually about its square.
_LEADING_RESIDUAL, _RESIDUAL = 0.01, 0.03


@dataclass(frozen=True)
class SvdReducer:
    """Orthonormal SVD ``directions`` (components by features), ordered by descending singular value."""

    singular_values: np.ndarray
    directions: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``reduced``, the projection of each row's ``vector`` onto the directions."""
        return df.withColumn("reduced", vectors.project("vector", self.directions))


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal ``axes`` (components by features) with the sample variance along each."""

    variances: np.ndarray
    axes: np.ndarray
    mean: np.ndarray
    total_variance: float

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's variance, explained variance ratio and cumulative ratio."""
        ratios = self.variances / (self.total_variance or 1.0)
        columns = (self.variances, ratios, np.minimum(np.cumsum(ratios), 1.0))
        return create_local_dataframe(
            spark,
            [
                (component, *map(float, row))
                for component, row in enumerate(zip(*columns), 1)
            ],
            "component int, variance double, variance_ratio double, cumulative_ratio double",
        )

    def points(self, df: DataFrame, n_axes: int = PCA_AXES) -> DataFrame:
        """Return each ``id`` with its centred coordinates pc1, pc2, ...; missing axes are null."""
        axes = self.axes[:n_axes]
        projected_df = df.withColumn(
            "point", vectors.project("vector", axes, axes @ self.mean)
        )
        return projected_df.select(
            "id", *(F.get("point", i).alias(f"pc{i + 1}") for i in range(n_axes))
        )


def colocate_equal_vectors(df: DataFrame) -> DataFrame:
    """Sort each partition so rows with the same ``vector`` are adjacent before dimensionality reduction.

    Dense coordinates are several times larger than a sparse vector, and file compression only helps
    when they repeat within a few rows.
    """
    return df.sortWithinPartitions(F.xxhash64("vector"))


def _gram_product(matrix: FeatureMatrix, block: np.ndarray) -> np.ndarray:
    """Compute A'A times ``block``, where A is the feature matrix."""

    def multiply_batch(
        batch: pa.RecordBatch, directions: np.ndarray
    ) -> list[np.ndarray]:
        rows = as_block(batch["vector"])
        return [rows.transposed(len(directions)).dot(rows.dot(directions))]

    total = sum_over_batches(matrix.rows.select("vector"), multiply_batch, block)
    return total[0] if total else np.zeros_like(block)


def _make_gram_multiplier(matrix: FeatureMatrix) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies by A'A, precomputing A'A if that is cheaper than a pass per block."""
    if matrix.width > _MAX_EXACT_WIDTH and gram.should_use_gram(matrix):
        return gram.GramMatrix.of(matrix).times
    return lambda block: _gram_product(matrix, block)


def _orthonormalize_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the part of ``block`` orthogonal to ``basis``; it may be empty."""
    for _ in range(2):
        threshold = _NOISE_TOLERANCE * (block**2).sum(axis=0).max(initial=0.0)
        block = block - basis @ (basis.T @ block)
        eigvals, eigvecs = np.linalg.eigh(block.T @ block)
        block = block @ (
            eigvecs[:, eigvals > threshold] / np.sqrt(eigvals[eigvals > threshold])
        )
    return block


def _check_block_size(width: int, k: int) -> None:
    if width * (k + _OVERSAMPLES) > MAX_BLOCK_CELLS:
        raise ValueError(
            f"{k} components of {width:,} features are too many to send to every task"
        )


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the k largest eigenvalues of a positive semi-definite matrix, and their eigenvectors as rows."""
    _check_block_size(width, k)
    if width <= _MAX_EXACT_WIDTH:
        block = np.eye(width)
    else:
        block = np.random.default_rng(seed).standard_normal((width, k + _OVERSAMPLES))

    tolerances = np.where(np.arange(k) < 10, _LEADING_RESIDUAL, _RESIDUAL)
    basis = products = np.empty((width, 0))
    for _ in range(MAX_PASSES):
        directions = _orthonormalize_against(block, basis)
        if not directions.size:
            break
        block = multiply(directions)
        basis = np.hstack([basis, directions])
        products = np.hstack([products, block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = np.maximum(eigvals[::-1][:k], 0.0)
        eigvecs = eigvecs[:, ::-1][:, :k].copy()
        ritz_vectors = basis @ eigvecs
        residuals = np.linalg.norm(products @ eigvecs - ritz_vectors * eigvals, axis=0)
        if np.all(residuals <= tolerances * eigvals + _NOISE_TOLERANCE * eigvals[0]):
            break
    else:
        raise ArithmeticError(
            f"{k} components have not converged in {MAX_PASSES} passes"
        )
    # Make the largest loading of each direction positive, so that signs are consistent across runs.
    signs = np.sign(ritz_vectors[np.abs(ritz_vectors).argmax(axis=0), np.arange(k)])
    return eigvals, (ritz_vectors * signs).T


def fit_svd(
    matrix: FeatureMatrix, components: int = SVD_COMPONENTS, seed: int = SEED
) -> SvdReducer | None:
    """Fit a truncated SVD without centring. Return None if the matrix has at most ``components`` features."""
    if components < 1:
        raise ValueError(f"Need at least one component, not {components}")
    if matrix.width <= components:
        return None
    eigvals, directions = _leading_eigenpairs(
        lambda block: _gram_product(matrix, block), matrix.width, components, seed
    )
    return SvdReducer(np.sqrt(eigvals), directions)


def fit_pca(
    matrix: FeatureMatrix,
    components: int = PCA_COMPONENTS,
    seed: int = SEED,
    totals: DataFrame | None = None,
) -> PrincipalComponents:
    """Fit a PCA, centring the matrix products rather than the vectors so that the vectors stay sparse.

    Pass ``totals`` to reuse an existing ``compute_feature_totals`` result for the matrix.
    """
    n, width = matrix.n_rows, matrix.width
    _check_block_size(width, components)
    moments = (
        (compute_feature_totals(matrix) if totals is None else totals)
        .toArrow()
        .sort_by("feature_index")
    )
    sums = moments["weight_sum"].to_numpy()
    square_sum = moments["square_sum"].to_numpy().sum()
    mean = sums / max(n, 1)
    scatter = square_sum - mean @ sums
    if scatter <= _NOISE_TOLERANCE * square_sum:
        return PrincipalComponents(np.empty(0), np.empty((0, width)), mean, 0.0)
    multiply = _make_gram_multiplier(matrix)
    eigvals, axes = _leading_eigenpairs(
        lambda block: multiply(block) - np.outer(sums, mean @ block),
        width,
        min(components, width, n),
        seed,
    )
    return PrincipalComponents(eigvals / (n - 1), axes, mean, scatter / (n - 1))


def describe_reducer(
    spark: SparkSession, reducer: SvdReducer | None, vectorizer: Vectorizer
) -> DataFrame:
    """Return one row per component with its singular value, direction and top terms by absolute loading."""
    rows = []
    if reducer:
        top_indices = np.argsort(-np.abs(reducer.directions), kind="stable")[
            :, :TOP_TERMS
        ]
        names = vectorizer.names(top_indices.ravel())
        terms = ([names[i] for i in indices if i in names] for indices in top_indices)
        rows = list(zip(count(1), reducer.singular_values, reducer.directions, terms))
    schema = "component int, singular_value double, direction array<double>, top_terms array<string>"
    return create_local_dataframe(spark, rows, schema)

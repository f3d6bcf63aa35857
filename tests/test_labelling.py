"""Tests that k-means pass optimisations do not change cluster assignments or random sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from chatsieve.functions.blocks import SparseBlock
from chatsieve.operators.passes import stage_batches, sum_over_batches


def _to_sparse_block(points):
    return SparseBlock.from_entries(
        *points.shape, *points.nonzero(), points[points != 0]
    )


def _random_points(rng, n_rows):
    return rng.random((n_rows, 40)) * (rng.random((n_rows, 40)) < 0.1)


def test_staged_batches_are_compressed_and_aggregate_correctly(spark):
    staged_df = stage_batches(
        spark.range(50_000).select((F.col("id") % 5000).alias("feature"))
    )
    [total] = sum_over_batches(
        staged_df, lambda batch, _: [batch["feature"].to_numpy().sum()], None
    )
    assert total == 10 * sum(range(5000))
    assert (
        staged_df.agg(F.sum(F.octet_length(staged_df.columns[0]))).first()[0]
        < 50_000 * 4
    )

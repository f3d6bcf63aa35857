"""An exact median for columns with too many distinct values for Spark's ``percentile``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 8192


def find_values_at_ranks(
    df: DataFrame,
    column: str,
    ranks: list[int],
    low: float,
    high: float,
    n_buckets: int = _NUM_BUCKETS,
) -> list[float]:
    """Return the values at the given ascending 0-based ranks among those from ``low`` to ``high``.

    Each pass builds a histogram and recurses into the bucket that contains the rank, until that
    bucket has a single distinct value. Only bucket aggregates are shuffled.
    """
    if low == high:
        return [low] * len(ranks)
    histogram = (
        df.filter(F.col(column).between(low, high))
        .groupBy(F.width_bucket(column, F.lit(low), F.lit(high), n_buckets))
        .agg(F.count("*"), F.min(column), F.max(column))
    )
    values, offset = [], 0
    for _, bucket_size, bucket_min, bucket_max in sorted(histogram.collect()):
        bucket_ranks = [
            rank - offset for rank in ranks if offset <= rank < offset + bucket_size
        ]
        if bucket_ranks:
            values += find_values_at_ranks(
                df, column, bucket_ranks, bucket_min, bucket_max, n_buckets
            )
        offset += bucket_size
    return values


def median(
    df: DataFrame, column: str, count: int, low: float, high: float
) -> float | None:
    """Compute the exact median of a column, given its count, minimum and maximum."""
    if count == 0:
        return None
    return (
        sum(find_values_at_ranks(df, column, [(count - 1) // 2, count // 2], low, high))
        / 2
    )

"""Bounded, reproducible sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.frames import collect_bounded
from chatsieve.operators.ranking import uniform
from chatsieve.sources.scratch import materialize

MAX_CLASSES = 256

# Texts larger than 1 / _MIN_TEXTS of the sample's byte budget are excluded.
_MIN_TEXTS = 16


def sample_per_class(
    df: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a class-balanced sample of about ``max_rows`` rows with a random sort key, ``ticket``.

    The rows below any ``ticket`` value also form a balanced sample. Rows with a null id or label
    are excluded.
    """
    df = df.filter(F.isnotnull("doc_id") & F.isnotnull(label_col))
    class_counts = collect_bounded(
        df.groupBy(label_col).count(), MAX_CLASSES, f"The list of '{label_col}' values"
    )
    if not class_counts.num_rows:
        return df.withColumn("ticket", F.lit(0.0))
    class_size = F.map_from_arrays(
        *(F.lit(column.to_pylist()) for column in class_counts.columns)
    )[F.col(label_col)]
    keyed_df = df.withColumn("ticket", uniform("doc_id", seed) * class_size)
    return keyed_df.filter(F.col("ticket") <= max_rows / class_counts.num_rows)


def fetch_texts(sample_df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect sampled rows in ``ticket`` order, up to ``max_rows`` rows and ``max_bytes`` of text."""
    sample_df = materialize(
        sample_df.filter(F.octet_length("text") <= max_bytes // _MIN_TEXTS)
    )
    sizes_df = (
        sample_df.select("ticket", F.octet_length("text"))
        .orderBy("ticket")
        .limit(max_rows + 1)
    )
    sort_keys, sizes = (column.to_numpy() for column in sizes_df.toArrow().columns)
    n_within_budget = min(
        np.searchsorted(np.cumsum(sizes), max_bytes, side="right"), max_rows
    )
    if n_within_budget < len(sort_keys):
        sample_df = sample_df.filter(
            F.col("ticket") < float(sort_keys[n_within_budget])
        )
    return (
        sample_df.toArrow()
        .sort_by([("ticket", "ascending"), ("text", "ascending")])
        .combine_chunks()
    )

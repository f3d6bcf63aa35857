"""Shared DataFrame and Column helpers for the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.words import BLOCK_BYTES, iter_text_blocks
from chatsieve.sources.scratch import materialize

Model = TypeVar("Model")

# A heavy (skewed) key holds more than 1 / MAX_HEAVY_KEYS of the rows, which bounds the number of such keys.
MAX_HEAVY_KEYS = 100_000
MIN_HEAVY_ROWS = 100

PAYLOAD_SCHEMA = "address long, parcel binary"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def decodable_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, so that it can be decoded safely."""
    return F.make_valid_utf8(text_or_empty())


def id_sort_key() -> list[Column]:
    """Return struct fields that sort by ``doc_id`` ascending, nulls last."""
    return [F.isnull("doc_id").alias("no_id"), F.col("doc_id")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key that is stable across reads, and return the DataFrame and key column name.

    Uses ``doc_id`` if it is unique and non-null. Otherwise generates a surrogate key, which
    requires materializing the table in the shared scratch directory.
    """
    key_col = unique_column_name(docs, "row")
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs.withColumn(key_col, F.col("doc_id").cast("long")), key_col
    return (
        materialize(docs.withColumn(key_col, F.monotonically_increasing_id())),
        key_col,
    )


def skew_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup``, which has one row per join key.

    ``count_col`` in ``lookup`` holds each key's row count in ``df``. Lookup rows for skewed keys are
    broadcast, so the matching rows of ``df`` are not shuffled. Both inputs are read several times.
    """
    join_keys = list(join_keys)
    n_rows = lookup.agg(F.sum(count_col)).first()[0] or 0
    skewed_lookup = F.broadcast(
        lookup.filter(F.col(count_col) > max(n_rows // MAX_HEAVY_KEYS, MIN_HEAVY_ROWS))
    )
    non_skewed = df.join(skewed_lookup, join_keys, "left_anti").join(
        lookup, join_keys, "left"
    )
    return non_skewed.unionByName(df.join(skewed_lookup, join_keys))


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size. Each worker deserializes it once and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]

    return get_model


def map_text_blocks(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Compute one value per ``text`` by applying ``kernel`` to blocks of whole, non-null texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[block]) for block in iter_text_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(apply, return_type)(decodable_text())


def build_payload_batch(
    shuffle_keys: Sequence[int], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    """Build a ``PAYLOAD_SCHEMA`` batch. Each payload packs many small records into one value for the shuffle."""
    return pa.record_batch(
        {
            "address": pa.array(shuffle_keys, pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def shuffle_and_apply(
    payloads: DataFrame,
    process_group: Callable[[int, Iterator[bytes]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by the ``address`` key and stream each key's payloads through ``process_group``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"].to_pylist(), batch["parcel"])
        )
        for shuffle_key, group in groupby(rows, itemgetter(0)):
            yield from process_group(
                shuffle_key, (payload.as_py() for _, payload in group)
            )

    return (
        payloads.repartition("address")
        .sortWithinPartitions("address")
        .mapInArrow(process_partition, schema)
    )

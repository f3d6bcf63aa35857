"""Build shuffled training shards with a two-pass external shuffle.

The first pass partitions rows into memory-sized buckets by a seeded hash. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of all rows, which is split into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.corpus import broadcast_model, text_or_empty, with_row_key
from chatsieve.llm.words import counts_to_offsets

BUCKET_BYTES = 32 * 1024 * 1024
RECORD_OVERHEAD = 16

# The minimum keeps all cores busy on small tables. The maximum limits the size of the broadcast
# bucket offset table; with the default bucket size it is reached at 280 TB.
MIN_BUCKETS = 256
MAX_BUCKETS = 1 << 23
# Each task processes adjacent buckets, up to this many full ones, to write fewer, larger files.
BUCKETS_PER_TASK = 8


def record_size() -> Column:
    """Estimate a document's size for bucketing as its UTF-8 byte length plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and gapless.

    The order depends on the rows, ``seed`` and ``bucket_bytes``, but not on the cluster or, if ids
    are unique, on the storage layout. Identical texts, duplicate rows and rows with a null id are
    shuffled like any others. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    docs = docs.drop("shard", "slot")
    full_buckets = math.ceil(
        (docs.agg(F.sum(record_size())).first()[0] or 0) / bucket_bytes
    )
    n_buckets = max(full_buckets, MIN_BUCKETS)
    if n_buckets > MAX_BUCKETS:
        raise ValueError(f"The table needs {n_buckets:,} buckets; raise bucket_bytes")
    keyed, key_col = with_row_key(docs)
    bucketed = keyed.select(
        F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(n_buckets)).alias("bucket"),
        F.col(key_col).alias("key"),
        F.struct("*").dropFields(key_col).alias("record"),
    )

    bucket_ids, row_counts = bucketed.groupBy("bucket").count().toArrow().columns
    bucket_starts = counts_to_offsets(
        np.bincount(bucket_ids.to_numpy(), row_counts.to_numpy(), n_buckets).astype(
            np.int64
        )
    )
    rows_per_shard, remainder = divmod(bucket_starts[-1], n_shards)
    get_offsets = broadcast_model(
        docs.sparkSession,
        (
            bucket_starts,
            counts_to_offsets(rows_per_shard + (np.arange(n_shards) < remainder)),
        ),
    )

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        bucket_offsets, shard_offsets = get_offsets()
        bucket_id = rows["bucket"][0].as_py()
        # Sort by key first to keep task retries deterministic. NumPy's shuffle is Fisher-Yates.
        order = np.argsort(rows["key"].to_numpy())
        np.random.default_rng([seed % 2**64, bucket_id]).shuffle(order)
        global_positions = bucket_offsets[bucket_id] + np.arange(len(order))
        shards = np.searchsorted(shard_offsets, global_positions, side="right") - 1
        slots = global_positions - shard_offsets[shards]
        return pa.table(
            {
                "record": rows["record"].take(order),
                "shard": shards.astype(np.int32),
                "slot": slots,
            }
        )

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        max(shuffle_partitions, math.ceil(full_buckets / BUCKETS_PER_TASK)), n_buckets
    )
    return (
        bucketed.withColumn("task", F.expr(f"int(bucket * {n_tasks} div {n_buckets})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bucket")
        .applyInArrow(
            shuffle_bucket,
            bucketed.selectExpr("record", "0 AS shard", "0L AS slot").schema,
        )
        .select("record.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to ``path/shard=N`` and read it back.

    Reading a shard's files in filename order yields its rows in slot order. ``path`` must not exist yet.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)

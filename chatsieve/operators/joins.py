"""A salted shuffle join that handles arbitrarily skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.sources import scratch

# A hot key must hold more than 1 / MAX_HOT_KEYS of the frequent keys' rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 10_000


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return ``_key`` and ``_n_salts`` for each hot key. Both sides of the join must see the same result."""
    frequent_keys = scratch.checkpoint(
        key_hashes.groupBy("_key").count().filter(F.col("count") > MIN_ROWS_PER_SALT)
    )
    n_rows = frequent_keys.agg(F.sum("count")).first()[0] or 0
    n_salts = F.ceil(F.col("count") / max(n_rows / MAX_HOT_KEYS, MIN_ROWS_PER_SALT))
    return frequent_keys.select("_key", n_salts.alias("_n_salts")).filter(
        "_n_salts > 1"
    )


def salted_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must have one row per join key. ``df`` is read twice.

    Rows with a hot key are salted across several tasks, and the lookup row is replicated for each salt.
    Only the hashes of the hot keys are broadcast. The salt is derived from the partition id, so even
    identical rows are distributed, and a retried task assigns the same salts.
    """
    key_hash = F.xxhash64(F.col(join_key).cast("string"))
    hot_keys = F.broadcast(_find_hot_keys(df.select(key_hash.alias("_key"))))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    row_salt = F.spark_partition_id() % n_salts
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left, right = (
        side.withColumn("_key", key_hash)
        .join(hot_keys, "_key", "left")
        .withColumn("_salt", salt)
        .drop(*hot_keys.columns)
        for side, salt in ((df, row_salt), (lookup_df, exploded_salts))
    )
    return left.join(right, [join_key, "_salt"], "left").drop("_salt")

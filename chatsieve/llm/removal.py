"""Remove rows from a corpus by key without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.bloom import MAX_FILTER_BYTES, build_membership_filter

MAX_BROADCAST_KEYS = 2_000_000


def anti_join_keys(
    df: DataFrame,
    keys: DataFrame,
    max_broadcast: int = MAX_BROADCAST_KEYS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Anti-join ``df`` against ``keys``, which has a single integer column. Rows with a null key are kept.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast instead and ``df`` is
    scanned twice: definite non-matches bypass the join, and possible matches are anti-joined. The two
    limits affect only the shuffle size, never the result.
    """
    [join_key] = keys.columns
    if keys.count() <= max_broadcast:
        return df.join(F.broadcast(keys), join_key, "left_anti")
    key_hash = F.xxhash64(F.col(join_key).cast("long"))
    might_match = build_membership_filter(keys.select(key_hash), max_filter_bytes)(
        key_hash
    )
    return df.filter(~might_match).unionByName(
        df.filter(might_match).join(keys, join_key, "left_anti")
    )

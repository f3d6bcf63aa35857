"""Exact deduplication in two passes.

The first pass builds a Bloom filter of potentially duplicated hashes. In the second, rows absent
from the filter are known to be unique and skip the shuffle. Only duplicate candidates are shuffled,
after a partial aggregation, and compared by SHA-256.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts form one group. Each group keeps the text with the most code points, breaking ties by smallest
``doc_id`` (nulls last). Exactly one copy of fully identical rows is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from chatsieve.llm.corpus import skew_left_join, id_sort_key, text_or_empty
from chatsieve.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def _remove_whitespace() -> Column:
    """Remove ASCII whitespace from the text. Literal replacements are much faster than a regex."""
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)), _WHITE_SPACE, text_or_empty()
    )


def _dedup_sort_key(tiebreaker: Column) -> Column:
    """Build a sort key that ranks the row to keep first."""
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        *id_sort_key(),
        tiebreaker.alias("tie"),
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The texts are read once; both passes run over their digests.
    """
    digest = F.unhex(F.sha2(_remove_whitespace(), 256)).alias("digest")
    digests = materialize(
        docs.select(
            digest, _dedup_sort_key(F.monotonically_increasing_id()).alias("own")
        )
    )
    is_candidate = build_duplicate_filter(
        digests.select(F.xxhash64("digest")), max_filter_bytes
    )(F.xxhash64("digest"))
    candidates = digests.filter(is_candidate)
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min("own").alias("best"), F.count("*").alias("group_size")
        )
    )
    unique_rows = digests.filter(~is_candidate).withColumns(
        {"best": F.col("own"), "group_size": F.lit(1)}
    )
    return (
        skew_left_join(candidates, groups, ["digest"], "group_size")
        .unionByName(unique_rows)
        .select(
            "own.doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("own.tie") == F.col("best.tie")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns."""
    text_hash = F.xxhash64(_remove_whitespace())
    is_candidate = build_duplicate_filter(docs.select(text_hash), max_filter_bytes)(
        text_hash
    )
    candidates = docs.filter(is_candidate).select(
        F.sha2(_remove_whitespace(), 256).alias("digest"),
        _dedup_sort_key(F.xxhash64("text")).alias("preference"),
        F.struct("*").alias("row"),
    )
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", "preference").alias("row")
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))

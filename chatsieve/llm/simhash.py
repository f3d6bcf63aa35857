"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Texts are scanned once. Only fingerprints and ids are shuffled, and fingerprints are deduplicated
before comparison. Two fingerprints within Hamming distance ``d`` match on at least one of any
``d + 1`` disjoint bit bands, so only those sharing a bucket are compared. Oversized buckets are
split recursively on the remaining bits, which bounds the work per task without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.bitslice import find_close_pairs
from chatsieve.llm.components import connected_components, find_component_roots
from chatsieve.llm.corpus import (
    skew_left_join,
    id_sort_key,
    map_text_blocks,
    with_row_key,
)
from chatsieve.llm.removal import anti_join_keys
from chatsieve.llm.words import TokenizedTexts, group_start_mask, concat_ranges
from chatsieve.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 2048

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.between_blanks(pc.ascii_lower(texts)).single_spaced()
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = concat_ranges(words.first[:-1], n_shingles)
    last_word = np.minimum(first_word + shingle_words, words.first[1:][text_idx]) - 1
    hash_bytes = (
        words.hash_spans(words.starts[first_word], words.ends[last_word])
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bin_offsets = text_idx * 256
    byte_counts = np.stack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts))
            for byte in hash_bytes.T
        ]
    )
    bit_counts = byte_counts.reshape(8, len(texts), 256).astype(
        float
    ) @ _BITS_OF_BYTE.astype(float)
    majority_bits = (
        2 * bit_counts.transpose(1, 0, 2).reshape(-1, 64) > n_shingles[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _free_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _extend_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits into ``n_bands`` disjoint bands and return each ORed with ``mask`` as a signed int."""
    free = _free_bits(mask)
    return [
        mask | sum(-(1 << 63) if bit == 63 else 1 << bit for bit in free[band::n_bands])
        for band in range(n_bands)
    ]


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(mask, key, fingerprint)`` rows where any pair within ``max_distance`` shares a mask and key."""
    entries = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    masks, finalized = [0], []
    while masks:
        extended_masks = F.map_from_arrays(
            F.lit(masks).cast("array<long>"),
            F.lit([_extend_mask(mask, max_distance + 1) for mask in masks]).cast(
                "array<array<long>>"
            ),
        )
        entries = entries.select(
            F.explode(extended_masks[F.col("mask")]).alias("mask"), "fingerprint"
        )
        entries = entries.select(
            "mask", F.expr("fingerprint & mask").alias("key"), "fingerprint"
        )
        bucket_sizes = (
            entries.filter(64 - F.bit_count("mask") > max_distance)
            .groupBy("mask", "key")
            .count()
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            flagged = materialize(
                skew_left_join(entries, oversized_buckets, ["mask", "key"], "count")
            )
            finalized.append(flagged.filter(F.isnull("count")).drop("count"))
            entries = flagged.filter(F.isnotnull("count"))
    return reduce(DataFrame.unionByName, finalized, entries)


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``(mask, key, fingerprint)`` rows so that no bucket spans multiple batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.flatnonzero(group_start_mask(buffer[0], buffer[1]))[-1]
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the near-duplicates in each bucket, with at most one edge per entry."""
    for entries in _iter_complete_buckets(batches):
        for mask in np.unique(entries[0]).tolist():
            _, keys, fingerprints = np.ascontiguousarray(entries[:, entries[0] == mask])
            bucket_ends = np.searchsorted(keys, keys, side="right")
            pairs = find_close_pairs(
                fingerprints.view(np.uint64),
                bucket_ends,
                _free_bits(mask),
                max_distance,
            )
            roots = fingerprints[find_component_roots(len(keys), *pairs)]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": roots[is_non_root]}
            )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Cluster distinct fingerprints by Hamming distance and return ``(fingerprint, root)`` rows.

    Pairs within ``max_distance`` form edges, and each connected component shares a root. Isolated
    fingerprints are omitted. ``max_bucket_size`` only affects how the work is partitioned.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    buckets = _assign_buckets(fingerprints, max_distance, max_bucket_size).repartition(
        "mask", "key"
    )
    edges = buckets.sortWithinPartitions("mask", "key", "fingerprint").mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _group_near_duplicates(
    docs: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with the size and canonical row (``leader``) of its group."""
    rows = materialize(
        docs.select(
            "doc_id",
            row_key.alias("row"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(*id_sort_key(), "row")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min(sort_key).alias("leader")
        )
    )
    roots = cluster_fingerprints(distinct.select("fingerprint"), max_distance)
    members = materialize(
        distinct.join(roots, "fingerprint", "left")
        .filter(F.isnotnull("root") | (F.col("n_rows") > 1))
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    group_aggs = F.min("leader").alias("leader"), F.sum("n_rows").alias("group_size")
    groups = materialize(members.groupBy("root").agg(*group_aggs))
    by_fingerprint = materialize(
        skew_left_join(members.drop("leader"), groups, ["root"], "group_size").drop(
            "root"
        )
    )
    return skew_left_join(rows, by_fingerprint, ["fingerprint"], "n_rows").withColumns(
        {
            "leader": F.coalesce("leader", sort_key),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the group, with nulls ordered last. ``kept`` is
    true for exactly one row with that id, even if the row is duplicated. Null, empty and
    whitespace-only texts all have fingerprint 0, so they belong to the same group.
    """
    grouped = _group_near_duplicates(
        docs, F.monotonically_increasing_id(), shingle_words, max_distance
    )
    is_canonical = F.col("row") == F.col("leader.row")
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group, as selected by ``find_near_duplicates``, preserving all columns."""
    keyed_docs, key_col = with_row_key(docs)
    grouped = _group_near_duplicates(
        keyed_docs, F.col(key_col), shingle_words, max_distance
    )
    duplicate_keys = materialize(
        grouped.filter(F.col("row") != F.col("leader.row")).select(
            F.col("row").alias(key_col)
        )
    )
    return anti_join_keys(keyed_docs, duplicate_keys).drop(key_col)

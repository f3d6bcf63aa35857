"""Find passages duplicated from earlier documents, shuffling only hashes of word n-grams.

Each n-gram is an entry of four integers. Entries are serialized to about ten bytes each and shuffled
into bounded-size buckets. Large bucket counts use several hops, so payloads stay large at any scale.
Before each hop, co-located occurrences of an n-gram get a salted hash and only the earliest is
forwarded under the original hash. This avoids skew when a passage appears in most documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.corpus import PAYLOAD_SCHEMA, shuffle_and_apply, build_payload_batch
from chatsieve.llm.words import (
    TokenizedTexts,
    iter_text_blocks,
    hash_ngrams,
    group_start_mask,
    concat_ranges,
    xxh64_avalanche,
)

BUCKET_BYTES = 8 * 1024 * 1024
MIN_BUCKETS = 256
MAX_FAN_OUT = 4096

_SEND_BUFFER_BYTES = 4 * 1024 * 1024
# The _PLACE field is twice the n-gram's word offset, plus one if the n-gram recurs in the same row.
_HASH, _DOC_ID, _ROW, _PLACE = range(4)
_SHIFT_BIAS = 1 << 40
# Width of the bitmaps used to aggregate a document's duplicate n-grams.
_BITMAP_BITS = 64


def _hash_windows(batch: pa.RecordBatch, ngram_size: int) -> np.ndarray:
    words = TokenizedTexts.between_blanks(batch["text"])
    counts = np.maximum(words.counts - ngram_size + 1, 0)
    ngram_starts = concat_ranges(words.first[:-1], counts)
    hashes = hash_ngrams(words.hashes(), ngram_size)[ngram_starts].view(np.int64)
    doc_ids, rows = (
        batch[name].to_numpy().repeat(counts) for name in ("doc_id", "row")
    )
    return np.column_stack(
        [hashes, doc_ids, rows, 2 * (ngram_starts - words.first[:-1].repeat(counts))]
    )


def _find_shared_hashes(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries with a non-unique hash, sorted by hash, doc id, row and position."""
    hashes = entries[:, _HASH].copy()
    order = np.argsort(hashes)
    is_group_start = group_start_mask(hashes[order])
    shared_idx = order[~(is_group_start & np.roll(is_group_start, -1))]
    return shared_idx[np.lexsort(entries[shared_idx].T[::-1])]


def _find_repeats(
    entries: np.ndarray, shared_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries whose hash also occurs under a smaller doc id, and of their originals."""
    is_group_start = group_start_mask(entries[shared_idx, _HASH])
    original_idx = shared_idx[is_group_start][np.cumsum(is_group_start) - 1]
    is_repeat = entries[shared_idx, _DOC_ID] > entries[original_idx, _DOC_ID]
    return shared_idx[is_repeat], original_idx[is_repeat]


def _salt_repeats(entries: np.ndarray) -> np.ndarray:
    """Deduplicate entries by n-gram and row, then salt the repeats along with a copy of their original."""
    shared_idx = _find_shared_hashes(entries)
    first_in_row = group_start_mask(
        entries[shared_idx, _HASH], entries[shared_idx, _ROW]
    )
    entries[shared_idx[~np.roll(first_in_row, -1)], _PLACE] |= 1
    repeat_idx, original_idx = _find_repeats(entries, shared_idx[first_in_row])
    unique_idx, inverse = np.unique(original_idx, return_inverse=True)
    salted_originals = entries[unique_idx]
    salted_originals[:, _HASH] += (
        xxh64_avalanche(salted_originals[:, _ROW].view(np.uint64)) | 1
    ).view(np.int64)
    entries[repeat_idx, _HASH] = salted_originals[inverse, _HASH]
    return np.concatenate(
        [np.delete(entries, shared_idx[~first_in_row], axis=0), salted_originals]
    )


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Serialize entries, grouping bytes of equal significance so that slowly changing ids compress well."""
    return (
        zstandard.compress(entries[:, 1:].view(np.uint8).T.tobytes(), 1)
        + entries[:, _HASH].tobytes()
    )


def _deserialize_entries(payload: bytes) -> np.ndarray:
    locations = (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        .reshape(3 * 8, -1)
        .T.copy()
        .view(np.int64)
    )
    return np.column_stack(
        [np.frombuffer(payload[-8 * len(locations) :], np.int64), locations]
    )


@dataclass(frozen=True)
class _ShuffleRouter:
    """Multi-hop shuffle router. Each hop sets one of a bucket id's ``n_hops`` digits to that digit of the hash."""

    fan_out: int
    n_hops: int

    @classmethod
    def to_buckets(cls, n_buckets: int, max_fan_out: int) -> _ShuffleRouter:
        n_hops = max(math.ceil(math.log(n_buckets, max_fan_out)), 1)
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def _send(
        self, entries: np.ndarray, bucket_id: int, hop: int
    ) -> Iterator[pa.RecordBatch]:
        entries, stride = _salt_repeats(entries), self.fan_out**hop
        digits = (entries[:, _HASH] // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        starts = np.flatnonzero(group_start_mask(digits[order]))
        next_buckets = bucket_id + stride * (
            digits[order[starts]].astype(np.int64) - bucket_id // stride % self.fan_out
        )
        yield build_payload_batch(
            next_buckets,
            [
                _serialize_entries(entries.take(idx, axis=0))
                for idx in np.split(order, starts)[1:]
            ],
        )

    def dispatch(
        self, ngram_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_text_blocks(batch["text"], _SEND_BUFFER_BYTES)
        ):
            entries = np.concatenate(
                [
                    _hash_windows(block[rows], ngram_size)
                    for rows in iter_text_blocks(block["text"])
                ]
            )
            block_hash = int(
                xxh64_avalanche(block["row"].to_numpy().view(np.uint64))[0]
            )
            yield from self._send(entries, block_hash % self.fan_out**self.n_hops, 0)

    def relay(
        self, hop: int, bucket_id: int, parcels: Iterator[bytes]
    ) -> Iterator[pa.RecordBatch]:
        return self._send(
            np.concatenate([_deserialize_entries(payload) for payload in parcels]),
            bucket_id,
            hop,
        )


def _match_repeats(_: int, parcels: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """Pair each repeat with its original. Adjacent n-grams with the same shift later merge into one passage.

    An n-gram that recurs within the target may have different neighbours there, so it is not merged.
    """
    entries = np.concatenate([_deserialize_entries(payload) for payload in parcels])
    repeats, originals = (
        entries[idx].T for idx in _find_repeats(entries, _find_shared_hashes(entries))
    )
    start = originals[_PLACE] // 2
    shift = np.where(
        repeats[_PLACE] % 2, _SHIFT_BIAS + start % 2, repeats[_PLACE] // 2 - start
    )
    yield pa.record_batch(
        {
            "target": repeats[_ROW],
            "source": originals[_ROW],
            "start": start,
            "shift": shift,
        }
    )


def _set_bit_positions(bitmap: Column) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(_BITMAP_BITS - 1)),
        lambda bit: F.getbit(bitmap, bit) == 1,
    )


def find_recurring_passages(
    texts: DataFrame,
    ngram_size: int,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``(target, source, start, n_words)`` for word spans of row ``source`` that likely occur in ``target``.

    ``texts`` must have a unique ``row``, a ``doc_id`` and a non-null ``text``. A source has a smaller doc
    id than its target. Barring 64-bit hash collisions, a target's passages cover all its n-grams that
    also occur under a smaller id. Each bucket receives the n-grams of about ``bucket_bytes`` of text.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    router = _ShuffleRouter.to_buckets(
        max(math.ceil(n_bytes / bucket_bytes), MIN_BUCKETS), max_fan_out
    )
    # Salts depend on which rows share a block, so sort to keep task retries deterministic.
    sorted_texts = texts.filter(F.isnotnull("doc_id")).sortWithinPartitions("row")
    payloads = sorted_texts.mapInArrow(
        partial(router.dispatch, ngram_size), PAYLOAD_SCHEMA
    )
    for hop in range(1, router.n_hops):
        payloads = shuffle_and_apply(
            payloads, partial(router.relay, hop), PAYLOAD_SCHEMA
        )
    matches = shuffle_and_apply(
        payloads, _match_repeats, "target long, source long, start long, shift long"
    )
    bitmaps = matches.groupBy(
        "target", "source", "shift", F.expr(f"start div {_BITMAP_BITS}").alias("page")
    ).agg(
        F.expr(f"bit_or(shiftleft(1L, int(start % {_BITMAP_BITS})))").alias("windows")
    )
    spans = F.zip_with(
        _set_bit_positions(F.expr("windows & ~shiftleft(windows, 1)")),
        _set_bit_positions(F.expr("windows & ~shiftrightunsigned(windows, 1)")),
        lambda first, last: F.struct(
            (F.col("page") * _BITMAP_BITS + first).cast("int").alias("start"),
            (last - first + ngram_size).alias("n_words"),
        ),
    )
    return bitmaps.select("target", "source", F.inline(spans))

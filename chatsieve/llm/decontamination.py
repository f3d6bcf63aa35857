"""Detect benchmark contamination in documents using fuzzy matching.

Texts and benchmark items are tokenized into lower-cased runs of letters and digits. Every item-sized
window of a text goes through three steps, all within the scan and without a shuffle:

1. Prefilter: skip windows with too few benchmark n-grams to match any item. By the q-gram lemma,
   this causes no false negatives.
2. Candidate generation: embed the window with CGK walks and look it up in bit-sampling LSH tables.
   The number of walks is chosen to meet the target recall.
3. Verification: compute the exact edit distance to each candidate, so there are no false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.cgk import (
    WalkHasher,
    allowed_edits,
    find_best_substring_match,
    padded_windows,
)
from chatsieve.llm.corpus import (
    map_text_blocks,
    broadcast_model,
    unique_column_name,
    with_row_key,
)
from chatsieve.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    group_start_mask,
    counts_to_offsets,
    concat_ranges,
)
from chatsieve.sources.scratch import broadcast_if_small, materialize

EDIT_RATE = 0.2
TARGET_RECALL = 0.95
# Maximum benchmark text per broadcast index. The index is roughly ten times the size of the text.
MAX_INDEXED_BYTES = 8 * 1024 * 1024

# Longer items are indexed in parts; at least one part has no more than its proportional share of the edits.
_MAX_WINDOW_WORDS = 64
_LENGTH_BUCKET_RATIO = 1.25
_WINDOW_BATCH_SIZE = 512
_PART_MASK = np.uint64((1 << 22) - 1)

_LEAKS_TYPE = "array<struct<item_id: long, edits: long, end_word: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "edits", "end_word")])
)


def _symbols(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | 1


def _iter_batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, count, _WINDOW_BATCH_SIZE)
    )


class _BitmapFilter:
    """An approximate membership filter for hashes, with false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray):
        self.shift = 64 - min(max(len(hashes).bit_length() + 7, 16), 27)
        self.bitmap = np.zeros(1 << (61 - self.shift), np.uint8)
        np.bitwise_or.at(self.bitmap, *self._locate(hashes))

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> (self.shift + 3)).view(np.int64), 1 << (
            hashes.astype(np.uint8) & 7
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._locate(hashes)
        return (self.bitmap[byte_indices] & bit_masks) != 0


class _LengthBucket:
    """LSH tables for benchmark items, or item parts, of similar length."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        detector: ContaminationDetector,
    ):
        edits = allowed_edits(lengths, detector.edit_rate)
        self.starts = starts
        self.reach = int((lengths + edits).max())
        # An edit changes at most q of a window's q-grams.
        min_shared = {q: int((lengths - q + 1 - q * edits).min()) for q in (1, 2, 3)}
        self.gram_words, self.min_grams = max(
            (q, count) for q, count in min_shared.items() if count > 0
        )
        self.hasher = WalkHasher.for_recall(
            np.sort(lengths), detector.edit_rate, detector.recall, detector.seed
        )
        entries = []
        for batch in _iter_batch_slices(len(starts)):
            keys, in_bounds = self.hasher.keys(
                padded_windows(symbols, starts[batch], lengths[batch])
            )
            entries.append(
                (keys & ~_PART_MASK | np.arange(len(starts), dtype=np.uint64)[batch])[
                    in_bounds
                ]
            )
        self.entries = np.sort(np.concatenate(entries))
        self.sieve = _BitmapFilter(self.entries & ~_PART_MASK)

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and the item part's word offset in the benchmark for each colliding pair."""
        keys = self.hasher.keys(windows)[0] & ~_PART_MASK
        table, window = np.nonzero(self.sieve.holds(keys))
        first_entry = np.searchsorted(self.entries, keys[table, window])
        counts = (
            np.searchsorted(
                self.entries, keys[table, window] | _PART_MASK, side="right"
            )
            - first_entry
        )
        parts = (self.entries[concat_ranges(first_entry, counts)] & _PART_MASK).view(
            np.int64
        )
        parts, window = np.divmod(
            np.unique(parts * len(windows) + window.repeat(counts)), len(windows)
        )
        return window, self.starts[parts]


class BenchmarkIndex:
    """A fuzzy search index over benchmark items, built from a table of ``item_id`` and non-null ``text``."""

    def __init__(self, items: pa.Table, detector: ContaminationDetector):
        words = TokenizedTexts.of_letters(items["text"].combine_chunks(), digits=True)
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.first = words.first
        self.max_edits = allowed_edits(words.counts, detector.edit_rate)
        n_parts = -(-words.counts // _MAX_WINDOW_WORDS)
        item_idx = np.repeat(np.arange(len(n_parts)), n_parts)
        part_idx = concat_ranges(np.zeros_like(n_parts), n_parts)
        starts = (
            words.first[item_idx]
            + words.counts[item_idx] * part_idx // n_parts[item_idx]
        )
        lengths = np.diff(starts, append=len(self.hashes))
        bucket_ids = (np.log(lengths) // math.log(_LENGTH_BUCKET_RATIO)).astype(int)
        bucket_masks = (bucket_ids == bucket_id for bucket_id in np.unique(bucket_ids))
        self.classes = [
            _LengthBucket(_symbols(self.hashes), starts[m], lengths[m], detector)
            for m in bucket_masks
        ]
        self.grams = {
            q: _BitmapFilter(hash_ngrams(self.hashes, q))
            for q in {b.gram_words for b in self.classes}
        }

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return sorted, distinct candidates as rows of (text index, item index, estimated start word)."""
        symbols = _symbols(hashes)
        candidates = [np.empty((0, 3), np.int64)]
        padded = np.pad(hashes, (0, 2 * _MAX_WINDOW_WORDS))
        prefix_sums = {
            q: counts_to_offsets(bitmap.holds(hash_ngrams(padded, q)))
            for q, bitmap in self.grams.items()
        }
        for bucket in self.classes:
            cum_hits = prefix_sums[bucket.gram_words]
            n_grams = bucket.reach - bucket.gram_words + 1
            starts = np.flatnonzero(
                cum_hits[n_grams:][: len(hashes)] - cum_hits[: len(hashes)]
                >= bucket.min_grams
            )
            text_idx = np.searchsorted(words.first, starts, side="right") - 1
            lengths = np.minimum(words.first[text_idx + 1] - starts, bucket.reach)
            n_hits = (
                cum_hits[starts + np.maximum(lengths - bucket.gram_words + 1, 0)]
                - cum_hits[starts]
            )
            starts, text_idx, lengths = (
                column[n_hits >= bucket.min_grams]
                for column in (starts, text_idx, lengths)
            )
            for batch in _iter_batch_slices(len(starts)):
                window, part_start = bucket.collisions(
                    padded_windows(symbols, starts[batch], lengths[batch])
                )
                item_idx = np.searchsorted(self.first, part_start, side="right") - 1
                match_start = starts[batch][window] - (
                    part_start - self.first[item_idx]
                )
                candidates.append(
                    np.column_stack([text_idx[batch][window], item_idx, match_start])
                )
        return np.unique(np.concatenate(candidates), axis=0)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with the edit distance and end word of each item's best match."""
        words = TokenizedTexts.of_letters(texts, digits=True)
        hashes = words.hashes()
        text_idx, item_idx, match_start = self._candidates(words, hashes).T
        length = np.diff(self.first)[item_idx]
        low = np.maximum(match_start - length, words.first[text_idx])
        high = np.minimum(match_start + 2 * length, words.first[text_idx + 1])
        # Merge overlapping spans before verification.
        new_span = group_start_mask(text_idx, item_idx) | (low > np.roll(high, 1))
        best: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for t, i, start, stop in zip(
            text_idx[new_span],
            item_idx[new_span],
            low[new_span],
            high[np.roll(new_span, -1)],
        ):
            pattern = self.hashes[self.first[i] : self.first[i + 1]]
            edits, end = find_best_substring_match(
                pattern.tolist(), hashes[start:stop].tolist()
            )
            if edits <= self.max_edits[i]:
                match = (edits, int(start + end - words.first[t]))
                best[t][i] = min(best[t].get(i, match), match)
        return pa.array(
            [[(self.item_ids[i], *match) for i, match in row.items()] for row in best],
            _LEAKS_ARROW_TYPE,
        )


@dataclass(frozen=True)
class ContaminationDetector:
    """Flags texts with a span that matches a benchmark item within ``edit_rate`` word edits per item word.

    Copies that differ only in case, spacing or punctuation are always detected. Copies with the
    maximum number of edits at random positions are detected with probability ``recall``, and closer
    copies with higher probability. Null and empty texts are never flagged, and items without words
    match nothing. Items are deduplicated by text, keeping the smallest ``item_id``.

    A benchmark larger than ``max_indexed_bytes`` is split into shards. Each shard takes one scan,
    and the matches are joined back to the documents.
    """

    edit_rate: float = EDIT_RATE
    recall: float = TARGET_RECALL
    max_indexed_bytes: int = MAX_INDEXED_BYTES
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 1 and 0 < self.recall < 1):
            raise ValueError("edit_rate and recall must lie between 0 and 1")

    def _leaks_of(self, items: DataFrame) -> Column:
        get_index = broadcast_model(
            items.sparkSession, BenchmarkIndex(items.toArrow().sort_by("text"), self)
        )
        return map_text_blocks(lambda texts: get_index().leaks(texts), _LEAKS_TYPE)

    def _with_leaks(
        self, docs: DataFrame, benchmark: DataFrame, leaks_col: str
    ) -> DataFrame:
        items = (
            benchmark.filter(F.isnotnull("text"))
            .groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
        )
        n_shards = (
            items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // self.max_indexed_bytes + 1
        if n_shards == 1:
            return docs.withColumn(leaks_col, self._leaks_of(items))
        keyed, key_col = with_row_key(docs)
        shards = (
            items.filter(F.pmod(F.xxhash64("text"), F.lit(n_shards)) == shard)
            for shard in range(n_shards)
        )
        hits = (
            materialize(
                keyed.select(key_col, F.explode(self._leaks_of(shard)).alias(leaks_col))
            )
            for shard in shards
        )
        leaks_by_row = (
            reduce(DataFrame.unionByName, hits)
            .groupBy(key_col)
            .agg(F.collect_list(leaks_col).alias(leaks_col))
        )
        annotated = keyed.join(broadcast_if_small(leaks_by_row), key_col, "left").drop(
            key_col
        )
        return annotated.withColumn(leaks_col, F.coalesce(leaks_col, F.array()))

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and ``leaks`` (``item_id``, ``edits``, ``end_word``) for each row."""
        annotated = self._with_leaks(docs.select("doc_id", "text"), benchmark, "leaks")
        return annotated.select(
            "doc_id",
            (F.size("leaks") > 0).alias("contaminated"),
            F.sort_array("leaks").alias("leaks"),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows, preserving all input columns."""
        leaks_col = unique_column_name(docs, "leaks")
        return (
            self._with_leaks(docs, benchmark, leaks_col)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

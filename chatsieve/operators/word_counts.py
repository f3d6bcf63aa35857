"""Exact keyword and top n-gram counts, pre-aggregated per batch slice to keep shuffles small."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.matching import build_terms_pattern
from chatsieve.functions.murmur import murmur3
from chatsieve.functions.scalars import lookup
from chatsieve.functions.text import MIN_TEXT_CHARS
from chatsieve.functions.vectors import text_slices
from chatsieve.operators.passes import iter_row_batches
from chatsieve.operators.ranking import get_top_per_group

NGRAM_BUCKETS = 1 << 13
NGRAM_LENGTHS = (1, 2, 3)

_HASH_MULTIPLIER = 1_000_003
# Tokens are prefiltered on keyword prefixes: the prefix length, and the number of prefixes per regex.
_SIEVE_CHARS, _SIEVE_KEYWORDS = 12, 300


def _iter_batch_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in iter_row_batches(batches)
        for row_slice in text_slices(batch[column])
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on spaces and return the distinct tokens, plus each occurrence's dictionary code and row index."""
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        pc.list_parent_indices(tokens).to_numpy(),
    )


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.fill_null(False).to_numpy(zero_copy_only=False)


def _sums(keys: np.ndarray, counts: np.ndarray, n_keys: int) -> np.ndarray:
    sums = np.zeros(n_keys, np.int64)
    np.add.at(sums, keys, counts)
    return sums


def _split_and_filter(
    texts: pa.Array, patterns: list[str]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize like ``_split``, keeping only tokens that match at least one pattern."""
    tokens, codes, rows = _split(texts)
    is_match = np.zeros(len(tokens), bool)
    for pattern in patterns:
        is_match |= _to_numpy_mask(pc.match_substring_regex(tokens, pattern))
    occurrence_mask = is_match[codes]
    return (
        tokens.filter(is_match),
        (np.cumsum(is_match) - 1)[codes[occurrence_mask]],
        rows[occurrence_mask],
    )


def count_keyword_matches(phrases: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Aggregate (phrase, copies) rows into ``hits`` per ``keyword``, omitting keywords no phrase contains."""
    unique_keywords = sorted(set(keywords))
    prefixes = [keyword[:_SIEVE_CHARS] for keyword in unique_keywords if keyword]
    patterns = [
        build_terms_pattern(prefixes[i : i + _SIEVE_KEYWORDS])
        for i in range(0, len(prefixes), _SIEVE_KEYWORDS)
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_batch_slices(batches, "phrase"):
            (tokens, codes, rows), copies, hits = (
                _split_and_filter(chunk["phrase"], patterns),
                chunk["copies"].to_numpy(),
                {},
            )
            for keyword in unique_keywords:
                if not keyword or " " in keyword:
                    matched_rows = np.flatnonzero(
                        _to_numpy_mask(pc.match_substring(chunk["phrase"], keyword))
                    )
                else:
                    matched_rows = rows[
                        _to_numpy_mask(pc.match_substring(tokens, keyword)).take(codes)
                    ]
                if len(matched_rows):
                    hits[keyword] = copies[
                        matched_rows[np.diff(matched_rows, prepend=-1) != 0]
                    ].sum()
            if hits:
                yield pa.record_batch(
                    {"keyword": list(hits), "hits": list(hits.values())}
                )

    counts = phrases.mapInArrow(count_partition, "keyword string, hits bigint")
    return counts.groupBy("keyword").agg(F.sum("hits").alias("hits"))


@dataclass(frozen=True)
class _NgramOccurrences:
    """All occurrences of n-grams of one length in a batch slice, in input order."""

    words: pa.Array
    codes: list[np.ndarray]
    buckets: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    copies: np.ndarray

    def count(self, bucket_mask: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return (n, ngram, occurrences) rows for the selected buckets and each n-gram's first occurrence index."""
        selected = np.flatnonzero(bucket_mask[self.buckets])
        words = [self.words.take(codes[selected]) for codes in self.codes]
        encoded = pc.binary_join_element_wise(
            *words, pa.scalar(" ", self.words.type)
        ).dictionary_encode()
        keys = encoded.indices.to_numpy()
        size = len(encoded.dictionary)
        first_indices = np.full(size, len(self.buckets))
        np.minimum.at(first_indices, keys, selected)
        columns = [
            np.full(size, len(words), np.int32),
            encoded.dictionary,
            _sums(keys, self.copies[selected], size),
        ]
        return pa.record_batch(columns, ["n", "ngram", "occurrences"]), first_indices


def _iter_ngrams(
    texts: pa.RecordBatch, stop_words: pa.Array, n_buckets: int
) -> Iterator[tuple[int, _NgramOccurrences]]:
    """Yield unigram, bigram and trigram occurrences after removing stop words and short words."""
    words, codes, rows = _split(texts["cleaned"])
    is_significant = (
        pc.utf8_length(words).to_numpy() >= MIN_TEXT_CHARS
    ) & ~_to_numpy_mask(pc.is_in(words, stop_words))
    codes, rows = codes[is_significant[codes]], rows[is_significant[codes]]
    row_lengths = np.bincount(rows)
    positions = np.arange(len(rows)) - (np.cumsum(row_lengths) - row_lengths)[rows]
    word_hashes = murmur3(words)[codes]
    copies = texts["copies"].to_numpy()[rows]
    for n in NGRAM_LENGTHS:
        starts, hashes = np.flatnonzero(positions + n <= row_lengths[rows]), 0
        for offset in range(n):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[starts + offset]
        word_codes = [codes[starts + offset] for offset in range(n)]
        yield n, _NgramOccurrences(
            words,
            word_codes,
            hashes % n_buckets,
            rows[starts],
            positions[starts],
            copies[starts],
        )


def _find_candidate_buckets(
    texts: DataFrame, stop_words: pa.Array, limits: Mapping[int, int], n_buckets: int
) -> dict[int, np.ndarray]:
    """For each n, return a mask of the hash buckets that may contain a top ``limits[n]`` n-gram.

    A bucket's total is an upper bound on the count of any n-gram in it. Summing the counts of each
    slice's local top n-grams gives a lower bound on the count needed to rank in the global top list.
    """

    def compute_partial_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {n: np.zeros(n_buckets, np.int64) for n in NGRAM_LENGTHS}
        for chunk in _iter_batch_slices(batches, "cleaned"):
            for n, ngrams in _iter_ngrams(chunk, stop_words, n_buckets):
                sums = _sums(ngrams.buckets, ngrams.copies, n_buckets)
                is_top_bucket = np.zeros(n_buckets, bool)
                totals[n] += sums
                is_top_bucket[np.argsort(-sums)[: 2 * limits.get(n, 0)]] = True
                top_counts, _ = ngrams.count(is_top_bucket)
                yield top_counts.append_column(
                    "bucket", pa.repeat(-1, top_counts.num_rows)
                )
        for n, sums in totals.items():
            nonzero = np.flatnonzero(sums)
            columns = [
                np.full(len(nonzero), n, np.int32),
                pa.nulls(len(nonzero), pa.string()),
                sums[nonzero],
                nonzero,
            ]
            yield pa.record_batch(columns, ["n", "ngram", "occurrences", "bucket"])

    bounds = (
        texts.select("cleaned", "copies")
        .mapInArrow(
            compute_partial_bounds,
            "n int, ngram string, occurrences bigint, bucket bigint",
        )
        .groupBy("n", "bucket", "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    ranked = get_top_per_group(
        bounds, max(1, *limits.values()), ["n", "bucket"], [F.desc("occurrences")]
    )
    bounds_table = ranked.filter(
        (F.col("bucket") >= 0) | (F.col("rank") == lookup("n", limits))
    ).toArrow()
    lengths, buckets, counts = (
        bounds_table[name].to_numpy() for name in ("n", "bucket", "occurrences")
    )
    candidate_masks = {}
    for n in NGRAM_LENGTHS:
        is_total = (lengths == n) & (buckets >= 0)
        is_lower_bound = (lengths == n) & (buckets < 0)
        candidate_masks[n] = (
            _sums(buckets[is_total], counts[is_total], n_buckets)
            >= counts[is_lower_bound].sum()
        )
    return {n: mask for n, mask in candidate_masks.items() if limits.get(n)}


def count_candidate_ngrams(
    texts: DataFrame, stop_words: Collection[str], limits: Mapping[int, int]
) -> DataFrame:
    """Compute partial counts for every n-gram that may rank in the top ``limits[n]``, including ties.

    ``texts`` needs id, cleaned and copies, and is scanned twice. Each output row has the ``occurrences`` of an
    (n, ngram) in one slice, and the ``id`` and ``position`` of its first occurrence. Rows with n = 0 count texts.
    """
    stop_word_array = pa.array(sorted(stop_words), pa.string())
    n_buckets = NGRAM_BUCKETS
    candidate_masks = _find_candidate_buckets(texts, stop_word_array, limits, n_buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_batch_slices(batches, "cleaned"):
            chunk = chunk.sort_by("id")
            zero = np.zeros(1, np.int32)
            text_count_row = [
                zero,
                [""],
                [chunk["copies"].to_numpy().sum()],
                chunk["id"][:1],
                [0],
            ]
            yield pa.record_batch(
                text_count_row, ["n", "ngram", "occurrences", "id", "position"]
            )
            for n, ngrams in _iter_ngrams(chunk, stop_word_array, n_buckets):
                if n in candidate_masks:
                    counts, first_indices = ngrams.count(candidate_masks[n])
                    counts = counts.append_column(
                        "id", chunk["id"].take(ngrams.rows[first_indices])
                    )
                    yield counts.append_column(
                        "position", pa.array(ngrams.positions[first_indices])
                    )

    return texts.mapInArrow(
        count_partition,
        "n int, ngram string, occurrences bigint, id bigint, position bigint",
    )

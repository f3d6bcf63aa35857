"""Deduplicate passages across documents using sharded Aho-Corasick automata.

Word-window hashes identify candidate duplicate passages, which are extracted from the earliest
document containing them. Each block of documents is a shard that compiles its candidate passages
into an automaton and scans its texts with it. The automaton matches the actual words and finds
every occurrence, so a hash collision can never cause a word to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once
from chatsieve.llm.corpus import text_or_empty, with_row_key
from chatsieve.llm.recurrence import MAX_FAN_OUT, find_recurring_passages
from chatsieve.llm.words import (
    TokenizedTexts,
    iter_text_blocks,
    group_start_mask,
    counts_to_offsets,
)
from chatsieve.sources import scratch

WINDOW_WORDS = 13

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_AUTOMATON_BYTES = 1024 * 1024
_MATCH_BATCH_SIZE = 65_536
_DIGIT_BITS = 5

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, n_words: long>>"


def _encode_fixed_width(codes: np.ndarray, width: int) -> str:
    """Encode each integer as ``width`` characters.

    The leading character uses a separate alphabet so that matches align to code boundaries.
    """
    digits = np.empty((len(codes), width), np.uint8)
    for pos in range(width):
        digits[:, pos] = (codes >> _DIGIT_BITS * pos) & ((1 << _DIGIT_BITS) - 1) | (
            0x20 if pos else 0x40
        )
    return digits.tobytes().decode("ascii")


def _find_occurrences(
    passages: pa.Array, tokens: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of passage, first-word and last-word indices for every match in ``tokens``."""
    words = TokenizedTexts.between_blanks(passages)
    encoded = words.strings().dictionary_encode()
    oov_code = len(encoded.dictionary)
    width = -(-oov_code.bit_length() // _DIGIT_BITS)
    patterns = _encode_fixed_width(encoded.indices.to_numpy(), width)
    offsets = (words.first * width).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i in range(len(passages)):
        automaton.add_word(patterns[offsets[i] : offsets[i + 1]], i)
    automaton.make_automaton()
    matches = automaton.iter(
        _encode_fixed_width(
            pc.index_in(tokens, encoded.dictionary).fill_null(oov_code).to_numpy(),
            width,
        )
    )
    while match_batch := list(islice(matches, _MATCH_BATCH_SIZE)):
        last_char, passage_idx = np.array(match_batch).T
        last_word = last_char // width
        yield passage_idx, last_word + 1 - words.counts[passage_idx], last_word


def _remove_passages_from_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.between_blanks(shard["text"])
    tokens = words.strings()
    text_idx = words.text_numbers()
    doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    candidates = pa.Table.from_struct_array(shard["passages"].flatten())
    distinct = candidates.group_by("words", use_threads=False).aggregate(
        [("owner", "min")]
    )
    passages = distinct["words"].combine_chunks()
    owner_ids = distinct["owner_min"].to_numpy()

    coverage_deltas = np.zeros(len(tokens) + 1, np.int64)
    for block in iter_text_blocks(passages, _AUTOMATON_BYTES):
        for passage_idx, first, last in _find_occurrences(passages[block], tokens):
            is_duplicate = (text_idx[first] == text_idx[last]) & (
                owner_ids[block][passage_idx] < doc_ids[text_idx[last]]
            )
            np.add.at(coverage_deltas, first[is_duplicate], 1)
            np.add.at(coverage_deltas, last[is_duplicate] + 1, -1)
    keep = np.cumsum(coverage_deltas[:-1]) == 0

    kept_offsets = counts_to_offsets(keep)[words.first]
    starts = np.flatnonzero(group_start_mask(text_idx, keep))
    starts, lengths = (
        starts[~keep[starts]],
        np.diff(starts, append=len(keep))[~keep[starts]],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.first[text_idx[starts]], lengths], ["start", "n_words"]
    )
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(kept_offsets),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(
                    kept_offsets.astype(np.int32), tokens.filter(keep)
                ),
                " ",
            ),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.first).astype(np.int32), removed_spans
            ),
        }
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _remove_passages_from_shard(batch[block])
        for batch in batches
        for block in iter_text_blocks(batch["text"])
    )


def _passages_by_target(texts: DataFrame, recurring: DataFrame) -> DataFrame:
    """Extract each distinct passage from its source once, then group passages by target ``row``."""

    def extract_passage(span: Column) -> Column:
        return span.withField(
            "words",
            F.array_join(F.slice("all_words", span["start"] + 1, span["n_words"]), " "),
        )

    distinct_spans = F.collect_set(F.struct("start", "n_words")).alias("spans")
    sources = texts.join(
        recurring.groupBy(F.col("source").alias("row")).agg(distinct_spans), "row"
    )
    passages = with_columns_once(
        sources, all_words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    ).select(
        F.col("row").alias("source"),
        F.col("doc_id").alias("owner"),
        F.inline(F.transform("spans", extract_passage)),
    )
    return (
        recurring.join(passages, ["source", "start", "n_words"])
        .groupBy(F.col("target").alias("row"))
        .agg(F.collect_list(F.struct("owner", "words")).alias("passages"))
    )


def _checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and release its shuffle files immediately instead of waiting for Spark's cleanup."""
    checkpointed = scratch.checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Remove passages that also appear in an earlier document.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the
    ``removed`` spans.

    Text is split on ASCII whitespace. A word is removed if it is part of a sequence of ``window``
    words that also appears in an input document with a smaller ``doc_id``. The remaining words are
    joined with single spaces. Duplicates within a text, or among rows with the same id, are kept.
    Rows with a null id never lose words or cause removals from other rows. ``max_fan_out`` only
    affects how the work is distributed.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts, _ = with_row_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    recurring = _checkpoint_and_clean_shuffle(
        find_recurring_passages(texts, window, max_fan_out=max_fan_out)
    )
    # A non-nullable join key gives this side the same plan in both joins, so Spark reuses its shuffle.
    by_row = texts.withColumn("row", F.coalesce("row", F.lit(0))).repartition("row")
    return by_row.join(
        _passages_by_target(by_row, recurring), "row", "left"
    ).mapInArrow(_remove_passages_from_batches, _RESULT_SCHEMA)

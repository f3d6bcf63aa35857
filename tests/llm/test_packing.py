import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatsieve.llm import packing, queries
from chatsieve.llm.bin_packing import (
    best_fit_decreasing,
    fix_dominant_bins,
    pack_histogram,
)
from chatsieve.llm.token_ids import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, read_texts


def _path(name=queries.PACKING_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def _assert_tightly_packed(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((row.length for row in chunks), initial=0)
        assert offsets == [row.offset for row in chunks] and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.005 * sum(row.length for row in rows) / capacity + 1
    return sequences


def _expand_bins(plan):
    bins = (
        [size for size, copies in group.content for _ in range(copies)]
        for group in plan
    )
    return [content for content, group in zip(bins, plan) for _ in range(group.count)]


def _min_bin_count(items, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (bin count, load of the last bin) over all item orderings."""
        candidates = []
        for i, size in enumerate(remaining):
            n_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(items)))[0]


def test_generated_document_chunks_match_reference_and_are_tightly_packed(
    spark, medium_dir
):
    rows = queries.packed_sequences(spark, medium_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in _expected_chunks(read_texts(medium_dir), 2048)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    _assert_tightly_packed(rows, 2048)


def test_edge_case_rows_are_assembled_into_sequences(odd_docs):
    packed = packing.pack_chunks(packing.chunk_documents(odd_docs, _path(), 512), 512)
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        _expected_chunks(EDGE_CASE_ROWS, 512)
    )
    assert sorted(packing.assemble_sequences(packed).collect()) == [
        (
            seq_id,
            b"".join(row.ids for row in chunks),
            [row.doc_id for row in chunks],
            [row.length for row in chunks],
        )
        for seq_id, chunks in sorted(_assert_tightly_packed(rows, 512).items())
    ]


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, no_docs):
    assert (
        packing.pack_chunks(packing.chunk_documents(no_docs, _path())).collect() == []
    )
    with pytest.raises(ValueError, match="2 pieces do not have 1 to 8"):
        packing.pack_chunks(
            spark.range(10).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 8
        )


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.PACKING_TOKENIZER, True), ("word_bpe_49k.json", False)],
)
def test_token_ids_match_reference_on_whitespace_edge_cases(name, word_by_word):
    rng = random.Random(0)
    parts = [
        *"  \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}aé€漢1.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = Encoder(Path(_path(name)).read_text())
    reference = Tokenizer.from_file(_path(name))
    actual = [
        x.tolist()
        for _, ids, offsets in encoder.encode(pa.array(texts))
        for x in np.split(ids, offsets[1:-1])
    ]
    assert encoder.word_by_word == word_by_word
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [len(ids) for _, ids, _ in encoder.encode(pa.array(["", ""]))] == [0]


@given(st.lists(st.integers(3, 30), max_size=10))
@settings(deadline=None, max_examples=400)
def test_fixing_dominant_bins_preserves_optimal_bin_count(items):
    fixed, remaining_counts = fix_dominant_bins(
        np.bincount(np.array(items, int), minlength=31), 30
    )
    bins = _expand_bins(fixed)
    remaining_items = np.repeat(np.arange(31), remaining_counts).tolist()
    assert sorted(sum(bins, remaining_items)) == sorted(items) and all(
        sum(content) <= 30 for content in bins
    )
    assert len(bins) + _min_bin_count(remaining_items, 30) == _min_bin_count(items, 30)


def test_fixes_dominant_bins_of_one_to_three_items():
    fixed, remaining_counts = fix_dominant_bins(
        np.bincount([99, 70, 30, 45, 31, 22, 20], minlength=101), 100
    )
    assert (
        _expand_bins(fixed) == [[99], [70, 30], [45, 31, 22], [20]]
        and not remaining_counts.any()
    )


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None)
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for size in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    plan = best_fit_decreasing(np.bincount(np.array(items, int), minlength=21), 20)
    assert sorted(map(sum, _expand_bins(plan))) == sorted(loads)


def test_packing_plan_stays_small_for_a_trillion_chunks():
    counts = np.append(0, np.random.default_rng(0).integers(10**9, size=2048))
    plan = pack_histogram(counts, 2048)
    packed_counts = np.zeros_like(counts)
    for group in plan:
        for size, copies in group.content:
            packed_counts[size] += copies * group.count
    assert np.array_equal(packed_counts, counts) and len(plan) <= 3 * 2048

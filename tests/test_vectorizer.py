import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.functions.blocks import SparseBlock, as_block, find_nearest_rows
from chatsieve.functions.murmur import murmur3
from chatsieve.functions.vectors import hash_terms, compute_term_weights
from chatsieve.operators.vectorizer import (
    Corpus,
    VocabularyLimits,
    Vectorizer,
    entries,
    term_counts,
)
from chatsieve.plans import matrix, vectors, vectors_sql
from chatsieve.sources.tables import Tables
from tests import brute
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def _measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_murmur3_matches_published_test_vectors():
    texts = ["", "foo", "hello", "The quick brown fox jumps over the lazy dog"]
    assert murmur3(pa.array(texts)).tolist() == [0, -156908512, 613153351, 0x2E4FF723]


@given(st.lists(st.text()), st.integers(0, 3))
def test_murmur3_matches_reference_on_sliced_arrays(texts, offset):
    batch = pa.array(texts, pa.string())[offset:]
    assert murmur3(batch).tolist() == [brute.murmur3(text) for text in texts[offset:]]


@given(arrays(float, (7, 5), elements=st.sampled_from([0, 0, 0, 1, -2, 0.5])))
def test_sparse_block_operations_match_dense_equivalents(dense):
    rows, columns = np.nonzero(dense)
    full_block = SparseBlock.from_entries(7, 5, rows, columns, dense[rows, columns])
    block = as_block(full_block.to_arrow()[1:])
    dense = dense[1:]
    other = np.arange(15.0).reshape(5, 3)
    labels = np.arange(6) % 2
    weights = np.arange(6.0)
    np.testing.assert_allclose(block.dense(np.array([4, 0, 4]), 5), dense[[4, 0, 4]])
    np.testing.assert_allclose(block.dot(other), dense @ other)
    np.testing.assert_allclose(block.transposed(5).dense(np.arange(5), 6), dense.T)
    np.testing.assert_allclose(
        block.on_features(np.array([1, 4])).dense(np.arange(6), 2), dense[:, [1, 4]]
    )
    np.testing.assert_allclose(
        block.to_unit_length().dense(np.arange(6), 5), brute.normalize_rows(dense)
    )
    np.testing.assert_allclose(
        block.group_sums(labels, weights, 2, 5)[1], weights[1::2] @ dense[1::2]
    )


def test_find_nearest_rows_is_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    dense = rng.random((20_400, 300)) * (
        rng.random((20_400, 300)) < 0.4 / np.arange(1, 301)
    )
    splits = dense[:20_000], dense[20_000:]
    blocks = [
        SparseBlock.from_entries(len(split), 300, *split.nonzero(), split[split != 0])
        for split in splits
    ]
    (labels, sq_distances), peak_bytes = _measure_peak_memory(
        lambda: find_nearest_rows(*blocks)
    )
    expected = (
        (splits[0] ** 2).sum(axis=1)[:, None]
        + (splits[1] ** 2).sum(axis=1)
        - 2 * splits[0] @ splits[1].T
    )
    np.testing.assert_allclose(sq_distances, expected.min(axis=1), atol=1e-12)
    np.testing.assert_allclose(
        sq_distances, expected[np.arange(20_000), labels], atol=1e-12
    )
    assert peak_bytes < 16 * 1024 * 1024


def test_counts_terms_without_exploding_rows(spark, plan_of):
    rows = [
        ("aa bb aa bb x aa", 3),
        (None, 1),
        ("", 2),
        ("где aa " * 100_000, 1),
        ("x", 1),
        (" bb где ", 2**55 + 1),
    ]
    doc_freqs, totals = Counter(), Counter()
    for cleaned, copies in rows:
        for term, n in Counter(brute.extract_terms(cleaned or "")).items():
            doc_freqs[term] += copies
            totals[term] += n * copies
    counts_df = term_counts(
        create_local_dataframe(spark, rows, "cleaned string, copies bigint").coalesce(1)
    )
    assert "Generate" not in plan_of(counts_df)
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        (term, doc_freqs[term], totals[term]) for term in totals
    )
    assert term_counts(
        create_local_dataframe(spark, [(None,), ("x",)], "cleaned string")
    ).isEmpty()


def test_hashed_vectors_match_reference(spark, data_dir):
    docs = brute.documents(data_dir)
    weights = brute.hash_vectorize(docs.texts)
    expected = [
        (docs.ids[row], bucket, weights[row, bucket])
        for row, bucket in zip(*np.nonzero(weights))
    ]
    assert_same_rows(
        collect_sorted_rows(vectors.vectorize_hash(spark, data_dir)), expected
    )


def test_hash_vectorizer_omits_buckets_that_sum_to_zero(spark):
    texts = ["foo hello", "foo", "x", ""]
    df = Vectorizer("hash", 2).transform(
        create_local_dataframe(spark, list(enumerate(texts)), "id int, text string")
    )
    weights = brute.hash_vectorize(texts, 2)
    expected = [(*cell, weights[cell]) for cell in zip(*weights.nonzero())]
    assert_same_rows(collect_sorted_rows(entries(df, "id")), expected)


@pytest.mark.parametrize("method", ["tfidf", "hash"])
def test_vectorizes_batch_of_long_texts_with_bounded_memory(monkeypatch, method):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    dictionary = pa.table(
        {
            "feature_index": [0, 1, 2],
            "feature_name": ["aaaa", "aaaa bb", "cc"],
            "idf": [1.0, 2, 3],
        }
    )

    def vectorize(texts):
        return (
            compute_term_weights(texts, dictionary, True)
            if method == "tfidf"
            else hash_terms(texts, 50)
        )

    texts = ["aaaa bb " * 1500, None, "cc aaaa " * 1000, ""]
    batch = pa.array(texts * 800)
    actual, peak_bytes = _measure_peak_memory(lambda: vectorize(batch))
    assert actual.to_pylist() == vectorize(pa.array(texts)).to_pylist() * 800
    assert peak_bytes < 64 * 1024 * 1024


def test_compare_vectorizers_matches_reference_statistics(spark, data_dir):
    docs = brute.documents(data_dir)
    counts = np.zeros_like(docs.matrix)
    sql_result = run_sql(vectors_sql.VECTORIZE_COUNT, data_dir)
    counts[np.searchsorted(docs.ids, sql_result["id"]), sql_result["feature_index"]] = (
        sql_result["occurrences"]
    )
    expected = []
    for method, dense in (
        ("tfidf", docs.matrix),
        ("count", counts),
        ("hash", brute.hash_vectorize(docs.texts)),
    ):
        values = dense[dense != 0]
        sparsity_stats = (
            len(values),
            1 - len(values) / dense.size,
            np.sum(~dense.any(1)),
            np.sum(~dense.any(0)),
        )
        expected.append(
            (
                method,
                *dense.shape,
                *sparsity_stats,
                values.min(),
                values.max(),
                values.std(),
            )
        )
    assert_same_rows(
        collect_sorted_rows(matrix.compare_vectorizers(spark, data_dir)), expected
    )


def test_compare_vectorizers_handles_empty_corpus(spark, empty_dir):
    assert collect_sorted_rows(matrix.compare_vectorizers(spark, empty_dir)) == [
        (method, 0, num_features, 0, None, 0, num_features, None, None, None)
        for method, num_features in (("count", 0), ("hash", 5000), ("tfidf", 0))
    ]


@pytest.mark.parametrize("method", ["tfidf", "count"])
def test_dictionary_join_fallback_matches_broadcast_lookup(spark, odd_dir, method):
    tables = Tables(spark, odd_dir)
    dictionary_df = tables.read("model_features")
    queries_df = tables.read("incoming_queries")
    join_vectorizer = Vectorizer.from_dictionary(dictionary_df, method, max_broadcast=3)
    assert (join_vectorizer.lookup, join_vectorizer.width) == (None, 6)
    results = [
        collect_sorted_rows(vectorizer.transform(queries_df).select("id", "vector.*"))
        for vectorizer in (
            join_vectorizer,
            Vectorizer.from_dictionary(dictionary_df, method),
        )
    ]
    assert_same_rows(*results)


@pytest.mark.parametrize(
    ("limits", "expected"),
    [
        (VocabularyLimits(), ["bb", "cc"]),
        (VocabularyLimits(max_features=1), ["cc"]),
        (VocabularyLimits(max_document_share=1.0), ["aa", "bb", "cc"]),
        (
            VocabularyLimits(
                max_features=10**6, min_documents=3, max_document_share=1.0
            ),
            ["aa"],
        ),
    ],
)
def test_fit_applies_vocabulary_limits(spark, limits, expected):
    corpus = Corpus.of(
        create_local_dataframe(
            spark, [("aa bb",), ("bb aa cc cc",), ("cc aa",)], "cleaned string"
        )
    )
    assert corpus.fit(limits=limits).names(range(9)) == dict(enumerate(expected))

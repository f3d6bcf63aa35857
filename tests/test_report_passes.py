"""Tests that reports limit input scans, avoid shuffling rare terms and return exact results."""

import random
from unittest import mock

import numpy as np
import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.operators import decomposition, exploration, gram, word_counts
from tests.compare import collect_sorted_rows
from tests.datasets import sparse_matrix


def _make_messages(spark):
    # Synthetic messages: a few common words with many tied counts, and a long tail of rare words.
    rng = random.Random(0)
    common_words = ["где", "код", "посылка", "как", "я", "𝐩𝐩", "𝐩𝐩𝐩", "склад"]
    texts = [
        " ".join([*rng.choices(common_words, k=rng.randint(0, 5)), f"номер{n}"])
        for n in range(1500)
    ]
    texts += [None, "", "?!", "я я я", "код " * 200_000 + "конец"]
    rows = [(2**62 - 7 * n, text, 1 + n % 2) for n, text in enumerate(texts)]
    return rows, create_local_dataframe(
        spark, rows, "id bigint, text string, copies bigint"
    ).repartition(3)


@pytest.mark.parametrize(
    ("n_buckets", "limits"),
    [(8192, {1: 3, 2: 20, 3: 40}), (7, {1: 9, 2: 4}), (8192, {1: 2000, 3: 1})],
)
def test_top_ngrams_match_ranking_of_full_counts(spark, monkeypatch, n_buckets, limits):
    monkeypatch.setattr(word_counts, "NGRAM_BUCKETS", n_buckets)
    (_, messages_df), columns = _make_messages(spark), [
        "n",
        "rank",
        "ngram",
        "occurrences",
    ]
    expected_df = exploration.rank_ngrams(
        exploration.count_ngrams(messages_df, {"как"}), limits, "first_seen"
    )
    assert collect_sorted_rows(
        exploration.top_ngrams(messages_df, {"как"}, limits).select(columns)
    ) == collect_sorted_rows(expected_df.select(columns))


def test_rare_ngrams_are_pruned_before_ranking(spark, monkeypatch):
    rank_spy = mock.Mock(wraps=exploration.rank_ngrams)
    monkeypatch.setattr(exploration, "rank_ngrams", rank_spy)
    exploration.top_ngrams(_make_messages(spark)[1], (), {1: 3, 2: 3, 3: 3})
    assert 10 <= rank_spy.call_args.args[0].count() < 100


def test_keywords_are_counted_without_explode(spark, plan_of):
    (rows, messages_df), keywords = _make_messages(spark), [
        "код",
        "ко",
        "номер1",
        "д к",
        "𝐩𝐩",
        "?",
        ".",
        "нигде",
    ]
    hits_df = exploration.keyword_hits(messages_df, keywords)
    expected_counts = [
        (word, sum(copies for _, text, copies in rows if word in (text or "")))
        for word in keywords
    ]
    assert dict(hits_df.select("keyword", "hits").collect()) == {
        word: n for word, n in expected_counts if n
    }
    assert "explode" not in plan_of(hits_df)


def test_pca_on_sparse_rows_avoids_scan_per_iteration(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((900, 600)) * (
        rng.random((900, 600)) < 0.5 / np.arange(1, 601) ** 0.7
    )
    points[0], points[1] = 0, 0.1
    vectors = sparse_matrix(spark, points)
    scan_spy = mock.Mock(wraps=decomposition.sum_over_batches)
    monkeypatch.setattr(decomposition, "sum_over_batches", scan_spy)
    gram_pca = decomposition.fit_pca(vectors, 5)
    assert scan_spy.call_count == 0

    monkeypatch.setattr(gram, "MAX_ROW_ENTRIES", 1)
    multi_pass_pca = decomposition.fit_pca(vectors, 5)
    assert scan_spy.call_count > 1
    np.testing.assert_allclose(gram_pca.variances, multi_pass_pca.variances, rtol=1e-10)
    np.testing.assert_allclose(gram_pca.axes, multi_pass_pca.axes, atol=1e-9)

"""Tests for vectorising long documents. All texts are synthetic."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.jobs import vectorize
from chatsieve.operators import vectorizer
from chatsieve.operators.vectorizer import Corpus, VocabularyLimits, term_counts
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def texts():
    """Return Zipf-distributed texts with a few common words and a long tail of rare ones."""
    rng = np.random.default_rng(0)
    return [" ".join(f"word{rank}" for rank in rng.zipf(1.3, 150)) for _ in range(60)]


@pytest.fixture
def counting(monkeypatch):
    spy = mock.Mock(wraps=term_counts)
    monkeypatch.setattr(vectorizer, "term_counts", spy)
    return spy


def test_long_texts_are_cleaned_once_and_rare_terms_are_not_shuffled(
    spark, tmp_path, texts, counting, plan_of
):
    df = create_local_dataframe(spark, list(enumerate(texts)), "id bigint, text string")
    with mock.patch.object(
        vectorize, "_save_vectors", wraps=vectorize._save_vectors
    ) as save_spy:
        vectorize.vectorize(
            df, str(tmp_path), text_column="text", limits=VocabularyLimits(20)
        )
    [((documents_df, *buckets), _)] = counting.call_args_list
    assert "regexp_replace" not in plan_of(documents_df) + plan_of(
        save_spy.call_args.args[0].rows
    )
    assert (
        term_counts(documents_df, *buckets).count()
        < term_counts(documents_df).count() / 5
    )


@pytest.mark.parametrize(
    ("limits", "n_counts"),
    [
        (VocabularyLimits(40), 1),
        (VocabularyLimits(1, 1, 1.0), 1),
        (VocabularyLimits(5000), 1),
        (VocabularyLimits(40_000), 1),
        (VocabularyLimits(20, 1, 0.04), 2),
    ],
)
def test_long_text_vocabulary_matches_full_count(
    spark, texts, counting, limits, n_counts
):
    edge_cases = [
        (None, 2),
        ("", 1),
        ("a b", 1),
        ("word1 word2", None),
        (f"{'я' * 40}а {'я' * 40}б " * 90, 2),
    ]
    rows = [*((text, 1 + n % 3) for n, text in enumerate(texts)), *edge_cases]
    corpus = Corpus(
        create_local_dataframe(spark, rows, "cleaned string, copies bigint"), 126
    )
    model = replace(corpus, has_long_texts=True).fit(limits=limits)
    assert counting.call_count == n_counts
    assert model.width and model.lookup.equals(corpus.fit(limits=limits).lookup)


@pytest.mark.parametrize("rows", [[], [(None,), ("",), ("a " * 300,)]])
def test_long_texts_without_terms_produce_no_features(spark, rows):
    assert (
        Corpus(
            create_local_dataframe(spark, rows, "cleaned string"),
            len(rows),
            has_long_texts=True,
        )
        .fit()
        .width
        == 0
    )


def test_long_and_short_text_paths_match_on_edge_cases(
    spark, tmp_path, texts, monkeypatch
):
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[0].upper()),
        (70, None),
        (71, ""),
        (72, "?!?"),
    ]
    df = create_local_dataframe(spark, rows, "id bigint, text string")
    options = {"text_column": "text", "limits": VocabularyLimits(50)}
    long_result = vectorize.vectorize(df, str(tmp_path / "long"), **options)
    monkeypatch.setattr(vectorize, "LONG_TEXT_BYTES", 10**6)
    short_result = vectorize.vectorize(df, str(tmp_path / "short"), **options)
    assert (
        (long_result.n_rows, long_result.n_null_texts)
        == (short_result.n_rows, short_result.n_null_texts)
        == (63, 1)
    )
    assert collect_sorted_rows(long_result.metadata) == collect_sorted_rows(
        short_result.metadata
    )
    assert (
        long_result.matrix.rows.orderBy("vector_index").collect()
        == short_result.matrix.rows.orderBy("vector_index").collect()
    )

"""Tests for training data preparation: relevance filtering of the query log and document indexing."""

import random
from unittest import mock

import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.functions import matching
from chatsieve.jobs import vectorize
from chatsieve.operators import relevance
from chatsieve.sources.tables import Tables
from tests.compare import collect_sorted_rows
from tests.datasets import RULES


@pytest.mark.parametrize(("n_terms", "longest"), [(0, 4), (1, 4), (30, 4), (3000, 9)])
def test_vectorized_matching_equals_naive_substring_search(spark, n_terms, longest):
    rng = random.Random(n_terms)

    # Terms and texts are synthetic and deliberately include regex metacharacters.
    def random_string(min_length, max_length):
        return "".join(
            rng.choices("aaя𝐩 .\\E(\n", k=rng.randint(min_length, max_length))
        )

    terms = {random_string(longest - 2, longest) for _ in range(n_terms)}
    texts = [None, *(random_string(0, 12) for _ in range(400))]
    df = create_local_dataframe(spark, list(enumerate(texts)), "id int, text string")
    expected = [
        (n, None if text is None else any(term in text for term in terms))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            df.select(
                "id", matching.contains_any_vectorized("text", terms).alias("found")
            )
        )
        == expected
    )


def test_both_stem_lists_are_matched_in_one_arrow_eval_node(spark, odd_dir, plan_of):
    plan = plan_of(
        relevance.filter_and_deduplicate(
            Tables(spark, odd_dir).read("query_log"), RULES
        )
    )
    assert plan.count("ArrowEvalPython") == 1


def test_documents_are_indexed_with_distinct_leading_sort_keys(
    spark, tmp_path, monkeypatch
):
    rows = [
        (9, "last"),
        (1, None),
        (None, "no id"),
        (5, "ab"),
        (7, "third"),
        (None, ""),
        (-3, "second"),
    ]
    number_rows_spy = mock.Mock(wraps=vectorize.number_rows)
    monkeypatch.setattr(vectorize, "number_rows", number_rows_spy)
    df = create_local_dataframe(spark, rows, "id bigint, cleaned string")
    corpus, n_null = vectorize.save_metadata(df, "cleaned", str(tmp_path), "tfidf")
    indexed_rows = collect_sorted_rows(
        corpus.documents.select("vector_index", "cleaned")
    )
    assert (indexed_rows, corpus.size, n_null) == (
        list(enumerate(["no id", "second", "third", "last"])),
        4,
        1,
    )
    assert corpus.documents.columns == ["id", "cleaned", "vector_index", "vector_file"]
    sort_input_df, [leading_key, *_], _ = number_rows_spy.call_args.args
    assert sort_input_df.select(leading_key).distinct().count() == 4

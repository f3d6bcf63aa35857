from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.llm import language, queries
from chatsieve.llm.crf import forward_backward
from chatsieve.llm.training_sample import sample_per_class, fetch_texts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, row_counts

# Syllables for three synthetic languages.
_SYLLABLES = {
    "aa": "ka lo mi ne pu ra",
    "bb": "zhu che shy tsa yo ka",
    "cc": "ба ве ги до жу зя",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, _SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(_SYLLABLES) * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "1 2 3", "digits"),
        (102, "ka lo", None),
        (None, "ka lo", "bb"),
    ]
    return language.fit_language_model(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def test_held_out_accuracy_on_generated_documents(spark, medium_dir):
    true_labels = (
        pq.read_table(f"{medium_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    rows = sorted(queries.document_languages(spark, medium_dir).collect())
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, true_labels)
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_detects_code_switching_and_requires_majority_language_only_with_min_score(
    spark, model
):
    def make_mixed_text(*segments):
        return " ".join(
            generate_text(n_words, 999, _SYLLABLES[lang]) for lang, n_words in segments
        )

    docs = documents(
        spark,
        [
            (1, make_mixed_text(("aa", 90), ("bb", 20), ("aa", 90))),
            (2, make_mixed_text(*zip(_SYLLABLES, [30] * 3))),
        ],
    )
    first, second = sorted(model.identify(docs).collect())
    assert (first.lang_pred, [span.lang for span in first.spans]) == (
        "aa",
        ["aa", "bb", "aa"],
    )
    assert [span.start for span in first.spans] == pytest.approx([0, 90, 110], abs=1)
    assert (first.score, second.score) == pytest.approx((0.9, 1 / 3), abs=0.03)
    assert row_counts(model.keep_identified(docs, min_score=0.5), "doc_id") == {(1,): 1}
    assert row_counts(model.keep_identified(docs), "doc_id") == {(1,): 1, (2,): 1}


def test_rejects_texts_with_mostly_unknown_letters(spark, model, plan_of):
    texts = [
        generate_text(50, 1, "αβ γε δο κι"),
        "漢字かな漢字 ka",
        None,
        "kalo mine pura λο",
        "12",
        "Kalo, ЖУЗЯ!",
    ]
    docs = documents(spark, list(enumerate(texts)))
    known_shares = [row.known_share for row in sorted(model.identify(docs).collect())]
    assert known_shares == pytest.approx([0, 2 / 20, 0, 12 / 16, 0, 1])
    filtered = model.keep_identified(docs)
    assert plan_of(filtered).count("ArrowEvalPython") == 1
    assert row_counts(filtered, "doc_id") == {(3,): 1, (5,): 1}


def test_only_texts_without_letters_are_undetermined(model, odd_docs, no_docs, plan_of):
    actual = Counter(
        (row.doc_id, row.lang_pred == "und", row.score == 0)
        for row in model.identify(odd_docs).collect()
    )
    expected_flags = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, has_no_letters, has_no_letters)
        for doc_id, has_no_letters in expected_flags
    )
    assert (
        model.languages == ("aa", "bb", "cc")
        and model.identify(no_docs).collect() == []
    )
    filtered = model.keep_identified(odd_docs)
    assert filtered.dtypes == odd_docs.dtypes and "Exchange" not in plan_of(filtered)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    odd_docs,
):
    untrained = language.fit_language_model(odd_docs)
    assert row_counts(untrained.identify(odd_docs), "lang_pred", "score") == {
        ("und", 0.0): len(EDGE_CASE_ROWS)
    }
    assert untrained.keep_identified(odd_docs).count() == sum(
        any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(range(6), (0, 4))
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=6)):
        label_pairs = labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]
        weight = np.exp(scores[labels, range(6)].sum() + transitions[label_pairs].sum())
        marginals[labels, range(6)] += weight
        np.add.at(transition_counts, label_pairs, weight)
    for actual, expected in zip(
        forward_backward(scores, transitions, is_start), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected / marginals[:, 0].sum())


def test_forward_backward_propagates_evidence_across_long_sequence():
    scores = np.zeros((2, 1001))
    scores[0, 500] = 40
    marginals, _ = forward_backward(scores, 8 * np.eye(2), np.arange(1001) == 0)
    np.testing.assert_allclose(
        marginals[0], (1 + np.tanh(4) ** abs(np.arange(1001) - 500)) / 2, atol=1e-5
    )


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(5000).selectExpr(
        "id doc_id", "repeat('x', 100) text", "if(id < 10, 'rare', 'hot') lang"
    )
    sample = fetch_texts(
        sample_per_class(docs, "lang", 200, seed=0), 200, max_bytes=6000
    )
    assert Counter(sample["lang"].to_pylist()) == {"rare": 10, "hot": 50}

import random
import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatsieve.frames import create_local_dataframe
from chatsieve.llm import convnet, queries, toxicity
from chatsieve.llm.words import TokenizedTexts
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

# Two synthetic languages, each defined by its syllables and made-up toxic words.
_LANGUAGES = {
    "aa": ("ka lo mi ne pu ra", ["grobnik", "snarfle"]),
    "bb": ("zhu che shy tsa yo dzi", ["blörpus", "blörpa", "blörpen"]),
}


def _make_network(rng):
    n_filters = len(convnet.FILTER_WIDTHS) * convnet.FILTERS_PER_WIDTH
    embedding_dim = convnet.DIMENSIONS
    shapes = [
        (1 << convnet.TABLE_BITS, embedding_dim),
        (n_filters, 3, embedding_dim),
        n_filters,
        n_filters,
        1,
    ]
    return convnet.TextConvNet(*(rng.normal(0, 0.2, shape) for shape in shapes))


def _logits(network, texts):
    return network.logits(
        *convnet.compute_embedding_indices(TokenizedTexts.of_letters(pa.array(texts)))
    )


def test_held_out_documents_are_classified_correctly(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        lang = rng.choice(list(_LANGUAGES))
        syllables, insults = _LANGUAGES[lang]
        words = generate_text(rng.randint(5, 200), doc_id, syllables).split()
        is_toxic = rng.random() < 0.2
        for insult in rng.choices(insults, k=2 * is_toxic):
            words.insert(rng.randint(0, len(words)), insult)
        rows.append((doc_id, " ".join(words), lang))
        labels.append((doc_id, int(is_toxic)))
    long_text = generate_text(60_000, 0, _LANGUAGES["aa"][0])
    rows += [(600, long_text, "aa"), (601, long_text + " Grobnik!", "aa")]
    labels += [(600, 0), (601, 1)]
    unlabelled = [(doc_id, text, "wrong") for doc_id, text, _ in rows[400:]]
    docs = create_local_dataframe(
        spark, rows[:400] + unlabelled, "doc_id long, text string, lang string"
    )
    scored = toxicity.score_toxicity(
        docs, create_local_dataframe(spark, labels[:400], "doc_id long, toxic int")
    ).collect()
    assert sorted((row.doc_id, row.predicted) for row in scored) == labels
    assert sorted((row.doc_id, row.language) for row in scored) == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_held_out_f1_on_generated_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_pred, y_true = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) >= 0.7


def test_scoring_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (500, 1),
        (500, 0),
        (501, None),
        (None, 1),
        (-20, 0),
        (-13, 0),
        (1000, 0),
        (1000, 0),
        (99_999, 1),
    ]
    scored = toxicity.score_toxicity(
        odd_docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert (
        len({round(row.score, 6) for row in scored if row.doc_id in (-20, -13, -6, 1)})
        == 1
    )


def test_handles_empty_labels_or_documents(spark, odd_docs, no_docs):
    no_labels, one_label = (
        create_local_dataframe(spark, rows, "doc_id long, toxic int")
        for rows in ([], [(1, 1)])
    )
    assert {
        row[1:] for row in toxicity.score_toxicity(odd_docs, no_labels).collect()
    } == {(0.0, 0, "und")}
    assert toxicity.score_toxicity(no_docs, one_label).collect() == []


def test_calibration_offsets_match_label_log_odds_per_language(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, 'aa', 'bb') AS language", "0D AS logit"
    )
    labels = docs.selectExpr(
        "doc_id", "int(doc_id % 10 < if(language = 'aa', 1, 5)) AS toxic"
    )
    logit_offsets = toxicity.calibrate(docs, labels, ("aa", "bb", "unlabelled"))
    assert logit_offsets == pytest.approx(
        {"aa": np.log(1 / 9), "bb": 0, "unlabelled": np.log(3 / 7)}, abs=0.05
    )


def test_batched_logits_match_unbatched_logits():
    network = _make_network(np.random.default_rng(0))
    texts = [
        "",
        "a",
        generate_text(40_000, 0),
        "",
        generate_text(2, 1),
        generate_text(9, 2),
    ]
    unbatched = [_logits(network, [text])[0] for text in texts]
    np.testing.assert_allclose(_logits(network, texts), unbatched, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = _make_network(rng)
    texts = [generate_text(12, 1), generate_text(30, 2)]
    labels = np.array([1, 0])
    indices, offsets = convnet.compute_embedding_indices(
        TokenizedTexts.of_letters(pa.array(texts))
    )
    grad_indices, (sparse_grads, *dense_grads) = network.gradients(
        np.split(indices, offsets[1:-1], axis=1), labels
    )
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, grad_indices, sparse_grads)
    for param_index, gradient in enumerate([embedding_grad, *dense_grads]):

        def loss(step):
            params = list(astuple(network))
            params[param_index] += step * gradient / np.linalg.norm(gradient)
            return np.logaddexp(
                0, (1 - 2 * labels) * _logits(convnet.TextConvNet(*params), texts)
            ).mean()

        assert (loss(1e-3) - loss(-1e-3)) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )

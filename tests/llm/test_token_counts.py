import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from chatsieve.llm import queries
from chatsieve.llm.token_counts import count_tokens
from chatsieve.llm.transducer import CountingTransducer, prefix_scan
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_texts, row_counts


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=str(model))


def _expected_token_counts(tokenizer, rows):
    counts = (
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )
    return Counter((*row, row[-1] > 4096) for row in counts)


def test_generated_documents_match_sentencepiece(spark, medium_dir, library):
    assert row_counts(
        queries.token_counts(spark, medium_dir)
    ) == _expected_token_counts(library, read_texts(medium_dir))


def test_edge_case_rows_match_sentencepiece_without_shuffle(
    odd_docs, no_docs, model, library, plan_of
):
    result = count_tokens(odd_docs, str(model))
    assert row_counts(result) == _expected_token_counts(
        library, EDGE_CASE_ROWS
    ) and "Exchange" not in plan_of(result)
    assert count_tokens(no_docs, str(model)).collect() == []


@pytest.mark.parametrize("chunk_chars", [1, 3, 64])
def test_random_and_repetitive_texts_match_sentencepiece_across_chunk_sizes(
    model, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    texts = [
        "".join(
            rng.choice(pieces)[rng.randint(0, 1) :] for _ in range(rng.randint(0, 12))
        )
        for _ in range(600)
    ]
    texts += [
        unit * rng.randint(1, 90) + rng.choice(pieces)
        for unit in (" ", "a", "-", "=", "ab", " .", "*") * 5
    ]
    counts = CountingTransducer.from_model(model.read_bytes()).count(texts, chunk_chars)
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_state_eviction_mid_text_does_not_change_count(model, library):
    text = generate_text(12_000, 0).replace(" ", "")
    transducer = CountingTransducer.from_model(model.read_bytes(), max_states=1)
    assert transducer.count([text], chunk_chars=1).tolist() == [
        len(library.encode(text))
    ]


def test_prefix_scan_matches_sequential_transitions():
    successors, counts = np.random.default_rng(0).integers(4, size=(2, 4, 37))
    scanned = successors.copy(), counts.copy()
    prefix_scan(*scanned)
    state, total = np.arange(4), 0
    for chunk in range(37):
        state, total = successors[state, chunk], total + counts[state, chunk]
        assert np.array_equal([state, total], [table[:, chunk] for table in scanned])


def test_rejects_vocabulary_that_cannot_be_compiled():
    with pytest.raises(ValueError, match="must be a piece"):
        CountingTransducer({"▁": 0.0, "a": -1.0, "ab": -2.0})

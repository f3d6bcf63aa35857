"""Word-level language identification that supports mixed-language (code-switched) texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.corpus import map_text_blocks, broadcast_model
from chatsieve.llm.crf import WordTagger
from chatsieve.llm.training_sample import sample_per_class, fetch_texts
from chatsieve.llm.words import BLOCK_BYTES, TokenizedTexts, group_start_mask

UNDETERMINED = "und"
MIN_KNOWN_RATIO = 0.5

MAX_TRAINING_ROWS = 2_000
MAX_TRAINING_BYTES = 6 * 1024 * 1024

_SPANS_TYPE = "array<struct<lang: string, start: long, n_words: long>>"
_PREDICTION_TYPE = f"struct<lang_pred: string, score: double, spans: {_SPANS_TYPE}, known_share: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained word tagger with its label-to-language mapping and training alphabet."""

    languages: tuple[str, ...]
    tagger: WordTagger | None
    alphabet: np.ndarray

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of_letters(texts)
        text_idx = words.text_numbers()
        probabilities = (
            self.tagger.probabilities(words)
            if self.tagger
            else np.zeros((1, len(text_idx)))
        )
        scores = np.stack(
            [np.bincount(text_idx, row, len(texts)) for row in probabilities]
        ) / np.maximum(words.counts, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            words.counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        word_labels = probabilities.argmax(axis=0)
        starts = np.flatnonzero(group_start_mask(text_idx, word_labels))
        spans = pa.StructArray.from_arrays(
            [
                lang_codes.take(word_labels[starts]),
                starts - words.first[text_idx[starts]],
                np.diff(starts, append=len(text_idx)),
            ],
            ["lang", "start", "n_words"],
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.first).astype(np.int32), spans
        )
        known_share = words.share_written_in(self.alphabet)
        columns = [
            lang_codes.take(text_labels),
            np.minimum(scores.max(axis=0), 1),
            spans_by_text,
            known_share,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "spans", "known_share"]
        )

    def _verdict(self, docs: DataFrame) -> Column:
        get_model = broadcast_model(docs.sparkSession, self)
        block_bytes = 8 * BLOCK_BYTES // max(len(self.languages), 4)
        return map_text_blocks(
            lambda texts: get_model()._judge(texts), _PREDICTION_TYPE, block_bytes
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, single-language ``spans`` and ``known_share`` per row.

        Words are sequences of letters. ``lang_pred`` is the language with the highest expected fraction
        of words, with ties broken alphabetically, and ``score`` is that fraction. Texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. ``known_share`` measures
        how much of the words the training alphabet covers. Predictions use only ``text``.
        """
        return docs.select("doc_id", F.inline(F.array(self._verdict(docs))))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.0,
        min_known_share: float = MIN_KNOWN_RATIO,
    ) -> DataFrame:
        """Filter to rows written in the model's languages, preserving all columns.

        Drops texts without letters and texts whose ``known_share`` is at most ``min_known_share``,
        where predictions are unreliable. Texts that mix supported languages are kept as long as
        the dominant language's fraction of words exceeds ``min_score``.
        A model with no languages keeps every text that contains letters.
        """
        prediction = self._verdict(docs)
        if not self.languages:
            return docs.filter(F.size(prediction["spans"]) > 0)
        return docs.filter(
            (prediction["known_share"] > min_known_share)
            & (prediction["score"] > min_score)
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` on a sample of whole texts, capped at ``max_rows`` and ``max_bytes``.

    The sample is balanced across languages. Rows with no id, no language or no letters are ignored.
    """
    sampled_docs = sample_per_class(
        labelled_docs.select("doc_id", "text", "lang"), "lang", max_rows, seed
    )
    sample = fetch_texts(sampled_docs, max_rows, max_bytes)
    sample = sample.filter(
        TokenizedTexts.of_letters(sample["text"].combine_chunks()).counts > 0
    )
    texts = sample["text"].combine_chunks()
    alphabet = TokenizedTexts.of_letters(texts).alphabet()
    if not sample.num_rows:
        return LanguageModel((), None, alphabet)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        tuple(languages), WordTagger.fit(texts, labels, seed), alphabet
    )

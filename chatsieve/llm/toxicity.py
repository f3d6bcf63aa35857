"""Toxicity scoring with a convolutional network and per-language threshold calibration.

The network is trained on a bounded sample and scores all texts in a single scan. Thresholds are
calibrated on all labelled rows, and only ids and scores are shuffled. Language is predicted from a
text's words, so its score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.convnet import TextConvNet, compute_embedding_indices
from chatsieve.llm.corpus import map_text_blocks, broadcast_model, text_or_empty
from chatsieve.llm.language import UNDETERMINED
from chatsieve.llm.training_sample import sample_per_class, fetch_texts
from chatsieve.llm.words import TokenizedTexts, iter_text_blocks, hash_ngrams
from chatsieve.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 16 * 1024 * 1024

_LEXICON_BUCKETS = 1 << 14
_LOGIT_LIMIT, _LOGIT_STEP = 30.0, 0.1
# Prior standard deviations, in log-odds, of the global shift around 0 and each language's shift around the global one.
_COMMON_SPREAD, _LANGUAGE_SPREAD = 3.0, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with per-language log-probabilities of hashed words for language detection."""

    network: TextConvNet
    languages: tuple[str, ...]
    lexicons: np.ndarray

    def _judge(self, texts: pa.Array) -> pa.Array:
        indices, offsets = compute_embedding_indices(
            TokenizedTexts.of_letters(texts, digits=True)
        )
        buckets = indices[0] % _LEXICON_BUCKETS
        language_ids = np.add.reduceat(
            self.lexicons.take(buckets, axis=1), offsets[:-1], axis=1
        ).argmax(axis=0)
        columns = [
            pa.array(self.languages).take(language_ids),
            self.network.logits(indices, offsets).astype(float),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "logit"])

    def logits(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted ``language`` and the uncalibrated ``logit`` for each row."""
        get_model = broadcast_model(docs.sparkSession, self)
        prediction = map_text_blocks(
            lambda texts: get_model()._judge(texts),
            "struct<language: string, logit: double>",
        )
        return docs.select("doc_id", F.inline(F.array(prediction)))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.filter(F.isnotnull("toxic"))
    return non_null_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )


def _fit_lexicons(features: list[np.ndarray], language_ids: np.ndarray) -> np.ndarray:
    counts = np.full((language_ids.max() + 1, _LEXICON_BUCKETS), 0.5)
    for indices, language_id in zip(features, language_ids):
        np.add.at(counts[language_id], indices[0] % _LEXICON_BUCKETS, 1.0)
    lexicons = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    lexicons[:, 0] = 0
    return lexicons


def _deduplicate_by_minhash(
    features: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the index of one text per label and MinHash signature.

    Near-duplicates would otherwise make their rare words appear predictive.
    """
    signatures = [
        hash_ngrams(indices[0].astype(np.uint64), 3)[:-1].min(initial=2**64 - 1)
        for indices in features
    ]
    return np.unique(
        np.array(signatures) ^ labels.astype(np.uint64), return_index=True
    )[1]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train a model to predict ``labels.toxic``, or return None if the training sample is empty.

    The sample holds at most ``max_rows`` untruncated texts and ``max_bytes`` bytes, with half of the
    rows allocated to each label. Language detection is trained on the same rows' ``lang`` column;
    a null value or missing column is treated as ``und``.
    """
    sampled = (
        sample_per_class(_deduplicate_labels(labels), "toxic", max_rows, seed)
        .orderBy("ticket")
        .limit(max_rows)
    )
    lang = F.coalesce(
        "lang" if "lang" in docs.columns else F.lit(None), F.lit(UNDETERMINED)
    )
    projected_docs = docs.select(
        "doc_id", text_or_empty().alias("text"), lang.alias("lang")
    )
    sample = fetch_texts(
        projected_docs.join(F.broadcast(sampled), "doc_id"), max_rows, max_bytes
    )
    if not sample.num_rows:
        return None
    texts, toxic, features = (
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        [],
    )
    for block in iter_text_blocks(texts):
        indices, offsets = compute_embedding_indices(
            TokenizedTexts.of_letters(texts[block], digits=True)
        )
        features += np.split(indices, offsets[1:-1], axis=1)
    languages, language_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    train_idx = _deduplicate_by_minhash(features, toxic)
    network = TextConvNet.fit([features[i] for i in train_idx], toxic[train_idx], seed)
    return ToxicityModel(
        network, tuple(languages), _fit_lexicons(features, language_ids)
    )


def _fit_logit_shift(
    histogram: list[tuple], prior_mean: float, prior_std: float
) -> float:
    """Grid-search for the logit shift that minimizes log loss under a Gaussian prior.

    ``histogram`` contains ``(language, logit, toxic, count)`` rows.
    """
    logits, toxic, counts = (
        np.array([row[1:] for row in histogram], float).reshape(-1, 3).T
    )
    shifts = prior_mean + np.arange(-200, 201) * _LOGIT_STEP / 2
    losses = np.logaddexp(0, (1 - 2 * toxic) * (logits + shifts[:, None])) @ counts
    return float(
        shifts[np.argmin(losses + ((shifts - prior_mean) / prior_std) ** 2 / 2)]
    )


def calibrate(
    logits: DataFrame, labels: DataFrame, languages: tuple[str, ...]
) -> dict[str, float]:
    """Fit per-language shifts that convert logits to calibrated log-odds, using all labelled rows.

    Languages with few labels are shrunk toward the global shift. Only a histogram of the logits is
    collected to the driver.
    """
    logit_bin = F.round(
        F.least(F.greatest("logit", F.lit(-_LOGIT_LIMIT)), F.lit(_LOGIT_LIMIT))
        / _LOGIT_STEP
    )
    labelled = logits.join(_deduplicate_labels(labels), "doc_id")
    histogram = sorted(
        labelled.groupBy("language", logit_bin * _LOGIT_STEP, "toxic").count().collect()
    )
    global_shift = _fit_logit_shift(histogram, 0.0, _COMMON_SPREAD)
    return {
        lang: _fit_logit_shift(
            [row for row in histogram if row.language == lang],
            global_shift,
            _LANGUAGE_SPREAD,
        )
        for lang in languages
    }


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = TOXICITY_THRESHOLD,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (toxicity probability), ``predicted`` and ``language`` for each row.

    ``predicted`` is 1 when ``score >= threshold``, which corresponds to a different raw logit in
    each language. ``labels`` has ``doc_id`` and ``toxic`` columns; null labels are ignored, and ids
    with conflicting labels are treated as toxic. Null and empty texts score the same as any text
    with no words. If there is no labelled text, all scores are 0. ``max_rows`` and ``max_bytes``
    bound the training sample.
    """
    model = fit_toxicity_model(docs, labels, max_rows, max_bytes)
    if model is None:
        scored = docs.select(
            "doc_id", F.lit(0.0).alias("score"), F.lit(UNDETERMINED).alias("language")
        )
    else:
        logits = materialize(model.logits(docs))
        shifts = calibrate(logits, labels, model.languages)
        shift = F.map_from_arrays(F.lit(list(shifts)), F.lit(list(shifts.values())))[
            F.col("language")
        ]
        scored = logits.withColumn("score", 1 / (1 + F.exp(-F.col("logit") - shift)))
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "language",
    )

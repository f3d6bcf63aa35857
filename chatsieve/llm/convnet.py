"""A convolutional text classifier with hashed embeddings, multiple filter widths and max pooling.

A word's embedding is a sum of embedding table rows: two for the word and two for each of its stems.
Inflected forms of a known word therefore share much of its embedding, while a hash collision affects
only one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chatsieve.llm.words import (
    TokenizedTexts,
    group_start_mask,
    counts_to_offsets,
    xxh64_avalanche,
)

TABLE_BITS = 20
DIMENSIONS = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_BYTES = (4, 5, 6, 7)

TRAINING_STEPS = 200

_BATCH_TEXTS = 32
_FILTER_RATE, _EMBEDDING_RATE = 0.01, 0.5
# Prior log-odds against an embedding row being associated with the label.
_PRIOR_LOG_ODDS = 7.0
_CHUNK_WORDS = 16_384

_WINDOW = max(FILTER_WIDTHS)
_WIDTHS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
# All filters span the widest window; narrower filters are zero-padded.
_FILTER_MASK = (np.arange(_WINDOW) < _WIDTHS[:, None])[:, :, None]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_embedding_indices(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices at each word position, and the text offsets.

    A stem of a longer word hashes differently from a whole word with the same letters. Texts are
    padded with index 0, whose embedding stays zero, so that no filter overlaps the next text.
    """
    lengths = words.ends - words.starts
    stems = [
        xxh64_avalanche(
            words.load(words.starts, np.minimum(lengths, n)) + 2 * n + (lengths > n)
        )
        for n in STEM_BYTES
    ]
    hash_halves = [
        half
        for hashes in (words.hashes(), *stems)
        for half in hashes.view(np.uint32).reshape(-1, 2).T
    ]
    offsets = counts_to_offsets(words.counts + _WINDOW)
    indices = np.zeros((len(hash_halves), offsets[-1]), np.int32)
    positions = np.arange(len(words.starts)) + _WINDOW * words.text_numbers()
    for row, half in zip(indices, hash_halves):
        row[positions] = np.maximum(half >> (32 - TABLE_BITS), 1)
    return indices, offsets


def _score_label_association(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each embedding row's association with label 1 from 0 to 1, weighted by confidence.

    Max pooling propagates gradients only to the words with the highest activations, so this score
    initializes the first embedding dimension (see Li et al., "Initializing Convolutional Filters
    with Semantic Features", 2017).
    """
    counts = np.zeros((2, 1 << TABLE_BITS))
    for indices, label in zip(texts, labels):
        counts[label][indices.ravel()] += 1
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    positive_rate = (counts[1] + base_rate / 4) / (counts.sum(axis=0) + 1 / 4)
    log_odds = counts[1] * np.log(positive_rate / base_rate) + counts[0] * np.log(
        (1 - positive_rate) / (1 - base_rate)
    )
    return (
        sigmoid(log_odds - _PRIOR_LOG_ODDS)
        * np.maximum(positive_rate - base_rate, 0)
        / (1 - base_rate)
    )


@dataclass(frozen=True)
class TextConvNet:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, indices: np.ndarray) -> np.ndarray:
        """Apply each filter to every complete window, without adding the bias."""
        vectors = sum(self.embeddings.take(row, axis=0) for row in indices)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _WINDOW * DIMENSIONS
        )[::DIMENSIONS]
        return self.filters.reshape(len(_WIDTHS), -1) @ np.ascontiguousarray(windows).T

    def logits(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each text. Long texts are pooled in chunks."""
        n_texts = len(offsets) - 1
        text_ids = np.repeat(np.arange(n_texts), np.diff(offsets))
        # Windows that start late in the padding overlap the next text, so assign them a sentinel ID.
        text_ids[(offsets[1:, None] - np.arange(1, _WINDOW)).ravel()] = n_texts
        pooled = np.full((len(_WIDTHS), n_texts + 1), -np.inf, np.float32)
        for start in range(0, offsets[-1] - _WINDOW + 1, _CHUNK_WORDS):
            responses = self._convolve(
                indices[:, start : start + _CHUNK_WORDS + _WINDOW - 1]
            )
            group_starts = np.flatnonzero(
                group_start_mask(text_ids[start : start + responses.shape[1]])
            )
            group_ids = text_ids[start + group_starts]
            pooled[:, group_ids] = np.maximum(
                pooled[:, group_ids],
                np.maximum.reduceat(responses, group_starts, axis=1),
            )
        return (
            np.maximum(pooled[:, :-1].T + self.filter_biases, 0) @ self.output
            + self.output_bias
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the embedding indices of the max-pooled windows and the gradients of the mean log loss.

        Gradients follow the dataclass field order. The embedding gradient is indexed by position
        within those windows.
        """
        argmax_windows = [
            indices[
                :, self._convolve(indices).argmax(axis=1)[:, None] + np.arange(_WINDOW)
            ]
            for indices in texts
        ]
        indices = np.stack(argmax_windows, axis=1)
        windows = self.embeddings[indices].sum(axis=0)
        hidden = np.maximum(
            (windows * self.filters).sum(axis=(2, 3)) + self.filter_biases, 0
        )
        logit_grad = (sigmoid(hidden @ self.output + self.output_bias) - labels) / len(
            labels
        )
        response_grad = logit_grad[:, None] * self.output * (hidden > 0)
        expanded_grad = response_grad[:, :, None, None]
        return indices, [
            (expanded_grad * self.filters).astype(np.float32),
            (expanded_grad * windows).sum(axis=0) * _FILTER_MASK,
            response_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(keepdims=True),
        ]

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int
    ) -> TextConvNet:
        """Train on padded embedding indices, using Adam for dense parameters and SGD for embeddings."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
        embeddings[1:, 0] = _score_label_association(texts, labels)[1:]
        filters = rng.normal(0, 0.1, (len(_WIDTHS), _WINDOW, DIMENSIONS))
        filters[:, :, 0] += 0.3
        biases = rng.uniform(-0.4, 0.1, len(_WIDTHS))
        output = np.full(len(_WIDTHS), 0.2)
        dense_params = [
            np.array(param, np.float32)
            for param in (filters * _FILTER_MASK, biases, output, [-2.0])
        ]
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        network = cls(embeddings, *dense_params)
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(texts), size=_BATCH_TEXTS)
            indices, (embedding_grad, *gradients) = network.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            np.subtract.at(embeddings, indices, _EMBEDDING_RATE * embedding_grad)
            embeddings[0] = 0
            for param, (mean, mean_sq), gradient in zip(
                dense_params, moments, gradients
            ):
                mean += 0.1 * (gradient - mean)
                mean_sq += 0.01 * (gradient**2 - mean_sq)
                param -= (
                    _FILTER_RATE
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-4)
                )
        return network

"""A linear-chain conditional random field (CRF) for word-level language identification.

Score arrays have one row per language and one column per word. Texts are concatenated into one
sequence, in which ``start_mask`` marks the first word of each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chatsieve.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    xxh64_avalanche,
)

FEATURE_BITS = 18
AFFIX_BYTES = (1, 2, 3, 4)
GRAM_BYTES = 3

TRAINING_STEPS = 80
# Mean number of words between language switches in the training texts.
MEAN_RUN_WORDS = 24

_BATCH_WORDS = 8192
_LEARNING_RATES = (0.2, 0.6)
_LANE_WORDS = 64
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Features:
    """Dictionary-encoded word features.

    Word ``i`` is vocabulary entry ``codes[i]``. Entry ``e`` has features ``ids[offsets[e]:offsets[e + 1]]``.
    """

    codes: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> _Features:
        """Extract hashed whole-word, affix and n-gram features for each distinct word."""
        encoded = words.strings().dictionary_encode()
        vocab = TokenizedTexts.between_blanks(encoded.dictionary)
        lengths = vocab.ends - vocab.starts
        fixed_features = [vocab.hashes()]
        for size in (np.minimum(lengths, n_bytes) for n_bytes in AFFIX_BYTES):
            fixed_features += [
                vocab.load(vocab.starts, size),
                vocab.load(vocab.ends - size, size),
            ]
        ngram_counts = np.maximum(lengths - GRAM_BYTES + 1, 0)
        offsets = counts_to_offsets(ngram_counts + len(fixed_features))
        values = np.empty(offsets[-1], np.uint64)
        for template, column in enumerate(fixed_features):
            values[offsets[:-1] + template] = column + template
        ngrams = vocab.load(
            concat_ranges(vocab.starts, ngram_counts), np.array(GRAM_BYTES)
        )
        values[concat_ranges(offsets[:-1] + len(fixed_features), ngram_counts)] = (
            ngrams + len(fixed_features)
        )
        return cls(
            encoded.indices.to_numpy(),
            (xxh64_avalanche(values) >> (64 - FEATURE_BITS)).view(np.int64),
            offsets,
        )

    def at(self, positions: np.ndarray) -> _Features:
        """Select the features of the words at ``positions``."""
        entries, codes = np.unique(self.codes[positions], return_inverse=True)
        counts = self.offsets[entries + 1] - self.offsets[entries]
        return _Features(
            codes,
            self.ids[concat_ranges(self.offsets[entries], counts)],
            counts_to_offsets(counts),
        )


def _propagate_messages(
    potentials: np.ndarray, start_mask: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Compute each word's normalised incoming message from the preceding words.

    The sequence is split into fixed-length lanes for vectorized processing. The pass repeats, with
    each lane initialized from the previous lane's final message, until the initial messages converge.
    """
    n_labels, n_words = potentials.shape
    padding = -n_words % _LANE_WORDS
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, -1, _LANE_WORDS
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    resets_by_step = [
        np.flatnonzero(step)
        for step in np.pad(start_mask, (0, padding)).reshape(-1, _LANE_WORDS).T
    ]
    incoming = np.empty_like(lanes)
    initial = np.full_like(lanes[0], 1 / n_labels)
    while True:
        message = initial.copy()
        for step, reset_lanes in enumerate(resets_by_step):
            message[:, reset_lanes] = 1 / n_labels
            incoming[step] = message
            message = transition_factors @ (message * lanes[step])
            message /= message.sum(axis=0)
        if np.allclose(initial[:, 1:], message[:, :-1], rtol=0, atol=_TOLERANCE):
            return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        initial[:, 1:] = message[:, :-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts."""
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    factors = np.exp(transitions)
    forward = _propagate_messages(potentials, start_mask, factors.T) * potentials
    backward = _propagate_messages(
        potentials[:, ::-1], np.roll(start_mask, -1)[::-1], factors
    )[:, ::-1]
    left = forward[:, :-1]
    right = (potentials * backward)[:, 1:]
    pair_weights = ~start_mask[1:] / ((factors.T @ left) * right).sum(axis=0)
    marginals = forward * backward
    return marginals / marginals.sum(axis=0), factors * (
        (left * pair_weights) @ right.T
    )


@dataclass(frozen=True)
class WordTagger:
    """A CRF tagger with parameters ``weights[label, feature]`` and ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _scores(self, features: _Features) -> np.ndarray:
        vocab_scores = [
            np.add.reduceat(row[features.ids], features.offsets[:-1])
            for row in self.weights
        ]
        return np.stack(vocab_scores).take(features.codes, axis=1)

    def probabilities(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's label probabilities, conditioned on the full text that contains it."""
        if not len(words.starts):
            return np.empty((len(self.weights), 0), np.float32)
        start_mask = np.zeros(len(words.starts) + 1, bool)
        start_mask[words.first] = True
        return forward_backward(
            self._scores(_Features.of(words)), self.transitions, start_mask[:-1]
        )[0]

    def _gradients(
        self, features: _Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for one labelled text: observed minus expected feature counts."""
        marginals, expected = forward_backward(
            self._scores(features), self.transitions, np.arange(len(labels)) == 0
        )
        observed = np.eye(len(self.weights), dtype=np.float32)[:, labels]
        vocab_grads = (
            np.bincount(features.codes, row).repeat(np.diff(features.offsets))
            for row in observed - marginals
        )
        feature_grads = [
            np.bincount(features.ids, row, 1 << FEATURE_BITS) for row in vocab_grads
        ]
        return (
            np.stack(feature_grads, dtype=np.float32),
            observed[:, :-1] @ observed[:, 1:].T - expected,
        )

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int) -> WordTagger:
        """Train with AdaGrad on texts with one label each. Every label needs at least one word.

        Word-level labels are not available, so each step builds a synthetic code-switched text with
        known labels by concatenating runs of words sampled from random languages and positions.
        """
        words = TokenizedTexts.of_letters(texts)
        rng = np.random.default_rng(seed)
        features = _Features.of(words)
        word_labels = labels[words.text_numbers()]
        label_order = np.argsort(word_labels, kind="stable")
        counts = np.bincount(word_labels)
        tagger = cls(
            np.zeros((len(counts), 1 << FEATURE_BITS), np.float32),
            np.zeros((len(counts),) * 2, np.float32),
        )
        params = tagger.weights, tagger.transitions
        accumulators = [np.ones_like(param) for param in params]
        for _ in range(TRAINING_STEPS):
            run_lengths = rng.geometric(
                1 / MEAN_RUN_WORDS, _BATCH_WORDS // MEAN_RUN_WORDS
            )
            run_labels = rng.integers(len(counts), size=len(run_lengths))
            targets = run_labels.repeat(run_lengths)
            positions = (
                counts_to_offsets(counts)[targets]
                + concat_ranges(rng.integers(counts[run_labels]), run_lengths)
                % counts[targets]
            )
            gradients = tagger._gradients(features.at(label_order[positions]), targets)
            for param, accumulator, gradient, learning_rate in zip(
                params, accumulators, gradients, _LEARNING_RATES
            ):
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)
        return tagger

"""Locality-sensitive hashing (LSH) for edit distance, using an embedding into Hamming space.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit determined by the step and symbol decides whether to
advance. Walks over similar sequences realign after an edit, so their embeddings have a small Hamming
distance and often match at a few sampled positions.

A sequence is a row of non-zero 32-bit symbols, padded with at least one zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chatsieve.llm.words import xxh64_avalanche

SAMPLED_STEPS = 4
TABLES_PER_WALK = 8
MAX_WALKS = 512

_TRIALS = 1000
_KEY_MULTIPLIER = 0x2545F4914F6CDD1D


def allowed_edits(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.floor(lengths * edit_rate + 1e-9).astype(np.int64)


def padded_windows(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the windows ``symbols[start:start + length]`` as zero-padded rows."""
    positions = np.arange(lengths.max() + 1)
    return symbols.take(starts[:, None] + positions, mode="clip") * (
        positions < lengths[:, None]
    )


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys by sampling CGK embeddings.

    ``coins[step, walk]`` is the odd multiplier that generates a step's random bit.
    ``samples[:, walk, table]`` lists the steps sampled for one hash table's key.
    """

    coins: np.ndarray
    samples: np.ndarray

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by step, walk and sequence. A walk stops advancing at the padding."""
        n_sequences, width = sequences.shape
        embeddings = np.empty((*self.coins.shape, n_sequences), np.uint32)
        positions = np.tile(np.arange(n_sequences) * width, (self.coins.shape[1], 1))
        for step_symbols, multipliers in zip(embeddings, self.coins[:, :, None]):
            sequences.take(positions, out=step_symbols, mode="clip")
            positions += (step_symbols * multipliers) >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sequence's key in each table, and a mask of the keys that sampled no padding.

        These in-bounds keys do not depend on what follows the sequence, so one walk from a text
        position covers windows of every length starting there.
        """
        embeddings, (_, n_walks, n_tables) = self.embed(sequences), self.samples.shape
        walks = np.arange(n_walks)[:, None]
        keys = np.arange(n_walks * n_tables, dtype=np.uint64).reshape(
            n_walks, n_tables, 1
        )
        for steps in self.samples:
            keys = keys * _KEY_MULTIPLIER + embeddings[steps, walks]
        in_bounds = embeddings[self.samples.max(axis=0), walks] != 0
        return xxh64_avalanche(keys).reshape(-1, len(sequences)), in_bounds.reshape(
            -1, len(sequences)
        )

    @classmethod
    def for_recall(
        cls, lengths: np.ndarray, edit_rate: float, recall: float, seed: int
    ) -> WalkHasher:
        """Build a hasher with enough walks to reach ``recall`` on simulated, maximally edited copies.

        The first table samples only steps at which no walk can have reached the padding, so exact
        copies are always found.
        """
        min_length = int(lengths.min())
        max_length = int(lengths.max())
        rng = np.random.default_rng([seed, min_length])
        n_steps = min_length + max_length
        originals, copies = _generate_edited_copies(
            rng.choice(lengths, _TRIALS), edit_rate, rng
        )
        multipliers = (
            rng.integers(1 << 32, size=(n_steps, MAX_WALKS), dtype=np.uint32) | 1
        )
        samples = rng.random((n_steps, MAX_WALKS, TABLES_PER_WALK)).argsort(axis=0)[
            :SAMPLED_STEPS
        ]
        samples[:, 0, 0] = np.linspace(0, min_length - 1, len(samples)).astype(int)
        # Simulated recall must exceed the target by two standard errors.
        max_misses = (1 - recall) * _TRIALS - 2 * np.sqrt(
            recall * (1 - recall) * _TRIALS
        )
        for walk in range(MAX_WALKS):
            walk_hasher = cls(multipliers[:, [walk]], samples[:, [walk]])
            keys, in_bounds = walk_hasher.keys(originals)
            missed = ~(in_bounds & (keys == walk_hasher.keys(copies)[0])).any(axis=0)
            originals = originals[missed]
            copies = copies[missed]
            if len(originals) <= max(max_misses, 0):
                return cls(
                    multipliers[:, : walk + 1].copy(), samples[:, : walk + 1].copy()
                )
        raise ValueError(
            f"Recall {recall} is out of reach at an edit rate of {edit_rate}"
        )


def _generate_edited_copies(
    lengths: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random sequences and copies with random insertions, substitutions and deletions.

    Each copy is followed by random symbols to simulate a match within a longer text.
    """
    n_edits = allowed_edits(lengths, edit_rate)
    positions = np.arange((lengths + n_edits).max() + 1)
    copies, noise = rng.integers(
        1, 1 << 32, (2, len(lengths), len(positions)), dtype=np.uint32
    )
    originals = copies * (positions < lengths[:, None])
    edit_positions = np.where(originals != 0, rng.random(originals.shape), 2).argsort(
        axis=1
    )
    for edit in range(n_edits.max()):
        edit_pos = edit_positions[:, [edit]]
        delta = rng.integers(-1, 2, (len(lengths), 1))
        shifted = np.take_along_axis(
            copies,
            np.clip(positions - delta * (positions >= edit_pos), 0, positions[-1]),
            1,
        )
        edited = np.where(
            (positions == edit_pos) & (delta >= 0), noise[:, [edit]], shifted
        )
        copies = np.where(n_edits[:, None] > edit, edited, copies)
        edit_positions += delta * (edit_positions > edit_pos)
    copies[:, -1] = 0
    return originals, copies


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` within ``text``.

    Uses Myers' bit-vector algorithm (1999). ``vert_pos`` and ``vert_neg`` encode the positive and
    negative deltas between adjacent cells in one column of the dynamic programming matrix.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match

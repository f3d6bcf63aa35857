"""Compile a SentencePiece BPE model to a deterministic transducer that counts tokens.

Each state represents the input suffix whose tokenization may still depend on later characters. A
transition consumes one character and emits the number of tokens it finalizes. The full transducer
has millions of states, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import sentencepiece

from chatsieve.llm.words import counts_to_offsets

CHUNK_CHARS = 64
# The state cache is cleared when it exceeds this size, and states are recompiled on demand.
MAX_STATES = 300_000

_CHUNKS_PER_BATCH = 16_384
_TABLE_BITS = 22
_COUNT_BITS = 16
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Symbol 0 marks end of text. Symbols 1 to 4 are unknown characters that fall back to that many byte tokens.
_FIRST_KNOWN_SYMBOL = 5
_UTF8_LIMITS = (0x80, 0x800, 0x10000, 0x110000)

_VALIDATION_TEXTS = (
    "",
    " ",
    "  Two  blanks\tand 1,024\r\nlines. ",
    "ﬁne Ｗide naïve <s> ▁ 漢字 \U0001f9a9\x00",
    "unbelievably",
)


def prefix_scan(successors: np.ndarray, counts: np.ndarray) -> None:
    """Compose per-chunk transition maps in place, using a parallel prefix scan with O(log n) steps.

    Starting from its state index ``s``, chunk ``i`` emits ``counts[s, i]`` tokens and moves to state
    index ``successors[s, i]`` of the next chunk. After the scan, column ``i`` covers chunks 0 to ``i``.
    """
    stride = 1
    while stride < counts.shape[1]:
        mid_states = successors[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid_states, 0
        )
        successors[:, stride:] = np.take_along_axis(
            successors[:, stride:], mid_states, 0
        )
        stride *= 2


class CountingTransducer:
    """BPE token counter that applies the highest-scoring merge first, breaking ties by leftmost position."""

    def __init__(self, scores: Mapping[str, float], max_states: int = MAX_STATES):
        self._scores = dict(scores)
        self._max_states = max_states
        self._unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._alphabet = sorted(piece for piece in scores if len(piece) == 1)
        if not set(self._alphabet).issuperset(_WORD_BOUNDARY_MARKER + "".join(scores)):
            raise ValueError("Every character of a piece must be a piece itself")
        self._n_symbols = _FIRST_KNOWN_SYMBOL + len(self._alphabet)
        self._symbols = np.repeat(
            np.arange(1, 5, dtype=np.int32), np.diff(_UTF8_LIMITS, prepend=0)
        )
        self._symbols[[ord(char) for char in self._alphabet]] = np.arange(
            _FIRST_KNOWN_SYMBOL, self._n_symbols
        )
        self._symbols[ord(" ")] = self._symbols[ord(_WORD_BOUNDARY_MARKER)]
        self._forget()

    @classmethod
    def from_model(
        cls, model: bytes, max_states: int = MAX_STATES
    ) -> CountingTransducer:
        """Compile a BPE model with byte fallback and no normalization. Raise ValueError for other models."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        )
        transducer = cls(
            {processor.id_to_piece(i): processor.get_score(i) for i in piece_ids},
            max_states,
        )
        if transducer.count(_VALIDATION_TEXTS).tolist() != [
            len(processor.encode(text)) for text in _VALIDATION_TEXTS
        ]:
            raise ValueError(
                "Only BPE models with byte fallback and without normalisation can be compiled"
            )
        transducer._forget()
        return transducer

    def _forget(self) -> None:
        self._pending, self._states, self._token_ends = [""], {"": 0}, {"": 0}
        self._keys = self._arcs = np.empty(0, np.int64)
        self._n_arcs = 0

    def _state(self, pending: str) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _merge(self, text: str) -> int:
        """Tokenize a short string and return a bitmask with bit ``i`` set if a token ends at offset ``i``."""
        boundaries = list(range(len(text) + 1))
        get_score = self._scores.get
        while scores := [
            get_score(text[start:end], -math.inf)
            for start, end in zip(boundaries, boundaries[2:])
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            del boundaries[scores.index(best_score) + 1]
        return sum(1 << boundary for boundary in boundaries[1:])

    def _ends(self, text: str) -> int:
        if text not in self._token_ends:
            self._token_ends[text] = self._merge(text)
        return self._token_ends[text]

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, packing the next state in the high bits and the token count in the low bits.

        Merges never cross a token boundary, so the prefix before a boundary tokenizes independently.
        An incomplete token can only start where the remaining text is a prefix of a piece. A
        boundary is final if it is present for every such candidate start.
        """
        if symbol < _FIRST_KNOWN_SYMBOL:
            return self._ends(self._pending[state]).bit_count() + symbol
        text = self._pending[state] + self._alphabet[symbol - _FIRST_KNOWN_SYMBOL]
        final_ends = -1
        for start in range(len(text)):
            if text[start:] in self._unfinished:
                final_ends &= self._ends(text[:start])
        final_ends = final_ends and final_ends & self._merge(text)
        return (
            self._state(text[max(final_ends.bit_length() - 1, 0) :]) << _COUNT_BITS
            | final_ends.bit_count()
        )

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``state * n_symbols + symbol`` in an open-addressing hash table, compiling on a cache miss."""
        n_slots = 1 << _TABLE_BITS
        if 2 * self._n_arcs >= len(self._keys):
            self._keys, self._arcs, self._n_arcs = (
                np.full(n_slots, -1),
                np.empty(n_slots, np.int64),
                0,
            )
        slots = (keys * _HASH_MULTIPLIER >> (64 - _TABLE_BITS)) & (n_slots - 1)
        misses = np.flatnonzero(self._keys[slots] != keys)
        while len(misses):
            to_insert = misses[self._keys[slots[misses]] < 0]
            for slot, key in dict(
                zip(slots[to_insert].tolist(), keys[to_insert].tolist())
            ).items():
                self._keys[slot], self._arcs[slot] = key, self._compile(
                    *divmod(key, self._n_symbols)
                )
                self._n_arcs += 1
            misses = misses[self._keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) & (n_slots - 1)
        return self._arcs[slots]

    def _run(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Process all chunks in lockstep and return stacked entry states, exit states and token counts."""
        entry_states = states
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            arcs = self._transitions(states * self._n_symbols + symbols)
            states = arcs >> _COUNT_BITS
            counts += arcs & ((1 << _COUNT_BITS) - 1)
        return np.stack([entry_states, states, counts])

    def _count_chunks(self, chunks: np.ndarray, pending: str) -> tuple[np.ndarray, str]:
        """Return the cumulative token count after each chunk and the pending suffix after the last.

        Each chunk's transition map starts with only the initial state and is extended until it
        covers every exit state of the previous chunk. This rarely takes more than one iteration.
        """
        entry_states = np.zeros(len(chunks), np.int64)
        entry_states[0] = self._state(pending)
        chunk_maps = [self._run(chunks, entry_states)]
        while True:
            entry_states, exit_states, counts = np.stack(chunk_maps, axis=1)
            state_matches = exit_states[:, None, :-1] == entry_states[None, :, 1:]
            unmatched = ~state_matches.any(axis=1)
            idx = np.flatnonzero(unmatched.any(axis=0))
            if not len(idx):
                break
            chunk_maps.append(chunk_maps[0].copy())
            chunk_maps[-1][:, idx + 1] = self._run(
                chunks[idx + 1], exit_states[unmatched[:, idx].argmax(axis=0), idx]
            )
        successors = np.column_stack(
            [state_matches.argmax(axis=1), np.arange(len(chunk_maps))]
        )
        prefix_scan(successors, counts)
        return counts[0], self._pending[exit_states[successors[0, -1], -1]]

    def count(self, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Return the token count of each text, including SentencePiece's leading word boundary marker."""
        prefixed_texts = [text and _WORD_BOUNDARY_MARKER + text for text in texts]
        chunk_offsets = counts_to_offsets(
            [len(text) // chunk_chars + 1 for text in prefixed_texts]
        )
        chunks = np.zeros((chunk_offsets[-1], chunk_chars), np.int32)
        for text, start in zip(prefixed_texts, (chunk_offsets * chunk_chars).tolist()):
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            chunks.ravel()[start : start + len(code_points)] = self._symbols.take(
                code_points
            )
        totals, pending = [np.zeros(1, np.int64)], ""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            if len(self._pending) > self._max_states:
                self._forget()
            cumulative_counts, pending = self._count_chunks(
                chunks[start : start + _CHUNKS_PER_BATCH], pending
            )
            totals.append(totals[-1][-1] + cumulative_counts)
        return np.diff(np.concatenate(totals)[chunk_offsets])

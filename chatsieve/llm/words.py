"""Tokenize blocks of text into spans over a shared byte buffer, avoiding per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Sized so that a block's working arrays fit in the CPU cache.
BLOCK_BYTES = 512 * 1024
# Per-row overhead added to the text size, which caps the row count of blocks with very short texts.
_ROW_BYTES = 128

_SPACE_BYTE = 0x20
_SEED = 42

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``block_bytes`` of text each. Individual texts are never split."""
    return split_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, block_bytes)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    block_ids = (np.cumsum(sizes) - sizes) // limit
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(group_start_mask(block_ids)).tolist(), len(sizes)]
        )
    )


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def byte_view(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the per-text offsets into it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``byte_view``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def xxh64_avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` values. Results are indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _P1
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return xxh64_avalanche(ngram_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A block of texts stored as word spans over a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace without normalizing them."""
        return cls._split(
            texts, lambda data: (data != _SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def of_letters(cls, texts: pa.Array, digits: bool = False) -> TokenizedTexts:
        """Tokenize texts into lowercased runs of Unicode letters, optionally including digits."""
        predicate = np.strings.isalnum if digits else np.strings.isalpha
        return cls._split(
            pc.utf8_lower(texts), lambda data: _accepted_byte_mask(data, predicate)
        )

    @classmethod
    def _split(
        cls, texts: pa.Array, find_word_bytes: Callable[[np.ndarray], np.ndarray]
    ) -> TokenizedTexts:
        data, offsets = byte_view(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.concatenate([data, np.full(8, _SPACE_BYTE, np.uint8)])
        in_word = find_word_bytes(data)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, in_word, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def strings(self) -> pa.StringArray:
        return to_string_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )

    def alphabet(self) -> np.ndarray:
        """Return the sorted distinct characters across all words."""
        return np.array(sorted(set(self.data[self.in_word].tobytes().decode())), "U1")

    def share_written_in(self, alphabet: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's word bytes covered by ``alphabet``, or 0 if it has no words."""
        oov_positions = np.flatnonzero(
            self.in_word
            & ~_accepted_byte_mask(self.data, partial(_alphabet_mask, alphabet))
        )
        text_offsets = np.append(self.starts, len(self.data))[self.first]
        n_bytes = np.diff(counts_to_offsets(self.ends - self.starts)[self.first])
        return (
            n_bytes - np.diff(np.searchsorted(oov_positions, text_offsets))
        ) / np.maximum(n_bytes, 1)

    def single_spaced(self) -> TokenizedTexts:
        """Return a copy with exactly one space after each word."""
        keep = self.in_word.copy()
        keep[self.ends] = keep[-8:] = True
        data = self.data[keep]
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE_BYTE
        return TokenizedTexts(
            data, data != _SPACE_BYTE, offsets[:-1], offsets[1:] - 1, self.first
        )

    def load(
        self, positions: np.ndarray, n_bytes: np.ndarray | None = None
    ) -> np.ndarray:
        """Read a little-endian uint64 at each position, optionally left-shifted to keep the first ``n_bytes``."""
        values = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))[
            positions
        ]
        return (
            values
            if n_bytes is None
            else values << (64 - 8 * n_bytes).astype(np.uint64)
        )

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash buffer spans with XXH64 (seed 42). Hashing is vectorized for spans shorter than 32 bytes."""
        lengths = ends - starts
        state = lengths.astype(np.uint64) + (_SEED + _P5)
        for offset in (0, 8, 16):
            idx = np.flatnonzero(lengths >= offset + 8)
            lane = _rotate_left(self.load(starts[idx] + offset) * _P2, 31) * _P1
            state[idx] = _rotate_left(state[idx] ^ lane, 27) * _P1 + _P4
        tail = self.load(starts + (lengths & ~7))
        idx = np.flatnonzero((lengths & 4) != 0)
        state[idx] = (
            _rotate_left(state[idx] ^ ((tail[idx] & 0xFFFFFFFF) * _P1), 23) * _P2 + _P3
        )
        tail[idx] >>= 32
        for byte in range(3):
            idx = np.flatnonzero((lengths & 3) > byte)
            state[idx] = (
                _rotate_left(state[idx] ^ (((tail[idx] >> 8 * byte) & 0xFF) * _P5), 11)
                * _P1
            )
        hashes = xxh64_avalanche(state)
        idx = np.flatnonzero(lengths >= 32)
        view = memoryview(self.data)
        spans = zip(starts[idx].tolist(), ends[idx].tolist())
        hashes[idx] = np.array(
            [xxhash.xxh64_intdigest(view[start:end], _SEED) for start, end in spans],
            np.uint64,
        )
        return hashes


def _alphabet_mask(alphabet: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Return a mask of the ``chars`` in ``alphabet``, using a code point lookup table to avoid sorting."""
    return np.isin(chars.view(np.uint32), alphabet.view(np.uint32), kind="table")


def _accepted_byte_mask(
    data: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a mask of the bytes in padded UTF-8 ``data`` whose character satisfies ``predicate``."""
    ascii_lookup = np.pad(
        predicate(np.arange(128, dtype=np.uint32).view("U1")), (0, 128)
    )
    mask = np.frombuffer(bytearray(data).translate(ascii_lookup.tobytes()), bool)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    code_points = data[lead_idx] & (0x7F >> widths)
    for byte in (1, 2, 3):
        code_points = np.where(
            widths > byte,
            (code_points << 6) | (data[lead_idx + byte] & 0x3F),
            code_points,
        )
    is_match = predicate(code_points.astype(np.uint32).view("U1"))
    mask[concat_ranges(lead_idx[is_match], widths[is_match])] = True
    return mask

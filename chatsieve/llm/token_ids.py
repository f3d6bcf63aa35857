"""Batch-encode texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from chatsieve.llm.words import (
    iter_text_blocks,
    byte_view,
    counts_to_offsets,
    concat_ranges,
    to_string_array,
)

_WORDS_PER_CALL = 256

# Bytes that cannot start a Unicode whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Splits occur only where a byte-level pre-tokenizer always splits: before a space or newline that
    follows a visible ASCII character, and before a space that precedes a visible character.
    """
    data, offsets = byte_view(texts.cast(pa.string()))
    idx = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
    prev = data[idx - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[idx] = ((prev > 0x20) & (prev < 0x7F)) | (
        (data[idx] == 0x20) & _IS_WORD_START_BYTE[data[idx + 1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Encoder:
    """Batch encoder matching ``tokenizers`` output, without added special tokens, truncation or padding.

    Plain byte-level tokenizers encode words independently, so the words in each batch are
    deduplicated before encoding. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.word_by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                0x20 < ord(char) < 0x7F
                for token in added_tokens
                for char in token.content
            )
        )
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def _ids(self, text: str | list[str]) -> list[int]:
        pretokenized = isinstance(text, list)
        return self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=pretokenized, add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and the per-word offsets."""
        batches = (
            words[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        return ids, np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), byte_view(words)[1]
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text offsets for each block of texts."""
        blocks = list(iter_text_blocks(texts))
        if not self.word_by_word:
            for block in blocks:
                ids = [self._ids(text) for text in texts[block].to_pylist()]
                yield block, np.fromiter(
                    chain.from_iterable(ids), np.uint32
                ), counts_to_offsets([len(x) for x in ids])
            return
        words, offsets_by_block = zip(
            *(_pre_tokenize(texts[block]) for block in blocks)
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        token_ids, word_offsets = self._encode_words(encoded.dictionary)
        codes_by_block = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(chunk) for chunk in words])
        )
        for block, text_offsets, codes in zip(blocks, offsets_by_block, codes_by_block):
            counts = word_offsets[codes + 1] - word_offsets[codes]
            yield block, token_ids[
                concat_ranges(word_offsets[codes], counts)
            ], counts_to_offsets(counts)[text_offsets]

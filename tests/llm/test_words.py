from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from chatsieve.llm.words import TokenizedTexts, iter_text_blocks
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.text(st.one_of(st.sampled_from(" \t\n\raB1."), st.characters(codec="utf-8"))),
    max_size=6,
)


def _group_words_by_text(words):
    strings = words.strings().to_pylist()
    return [strings[start:stop] for start, stop in zip(words.first, words.first[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_splits_on_ascii_whitespace(texts):
    words = TokenizedTexts.between_blanks(pa.array(["cut off", *texts])[1:])
    assert (
        _group_words_by_text(words)
        == _group_words_by_text(words.single_spaced())
        == [split_words(text) for text in texts]
    )


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_letter_tokenization_matches_unicode_categories(texts, include_digits):
    column = pa.array(texts, pa.string())
    is_word_char = str.isalnum if include_digits else str.isalpha
    lowercased = pc.utf8_lower(column).to_pylist()
    expected = [
        ["".join(chars) for is_word, chars in groupby(text, is_word_char) if is_word]
        for text in lowercased
    ]
    assert (
        _group_words_by_text(TokenizedTexts.of_letters(column, include_digits))
        == expected
    )


def test_span_hashes_match_xxh64_at_every_length():
    words = TokenizedTexts.between_blanks(pa.array(["naïve-漢字-" * 10]))
    ends = np.arange(3, 100)
    expected = [xxhash.xxh64_intdigest(words.data[3:end].tobytes(), 42) for end in ends]
    assert words.hash_spans(np.full(len(ends), 3), ends).tolist() == expected


def test_blocks_cover_all_rows_once():
    texts = pa.array(["x" * size for size in (5000, 0, 10, 900, 900, 0, 0, 3000)])
    assert [
        row
        for row_slice in iter_text_blocks(texts, 1000)
        for row in range(8)[row_slice]
    ] == list(range(8))
    assert list(iter_text_blocks(texts[:0])) == []

"""Text normalisation and tokenisation using built-in column expressions.

A message is processed in these stages::

    text     ' Ага, я ЖДУ код?'
    phrase   'ага, я жду код?'      lowercased and trimmed
    cleaned  'ага я жду код '       each run of non-word characters becomes one space
    words    [ага, я, жду, код]
    tokens   [ага, жду, код]        words of two or more characters
    terms    tokens + [ага жду, жду код]

Java's ``\\w`` and ``\\s`` match ASCII only, so the patterns use Unicode character classes.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import accumulate, chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.functions.matching import equals_any

# Unicode's White_Space characters and the four information separators U+001C to U+001F.
_SPACE_RANGES = (range(0x09, 0x0E), range(0x1C, 0x21), range(0x2000, 0x200B))
_OTHER_SPACES = (0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, chain(*_SPACE_RANGES, _OTHER_SPACES)))

_NON_SPACE_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"

MIN_TOKEN_CHARS = 2
MIN_TEXT_CHARS = 3


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def phrase(text: Column | str) -> Column:
    """Lowercase and trim the text, preserving punctuation. Null becomes ''.

    The UNICODE collation is used because plain ``lower`` depends on the JVM locale. The result is
    converted back to binary collation so that it compares by code point.
    """
    lowercase_text = F.lower(F.collate(null_to_empty(text), "UNICODE"))
    return strip(F.collate(lowercase_text, "UTF8_BINARY").cast("string"))


def replace_non_word_chars(lowercase_text: Column | str) -> Column:
    """Replace each run of characters other than letters, numbers and '_' with a single space."""
    return F.regexp_replace(lowercase_text, _NON_WORD_PATTERN, " ")


def clean_text(text: Column | str) -> Column:
    """Normalise raw text. The result is not trimmed again: 'где?' becomes 'где '."""
    return replace_non_word_chars(phrase(text))


def char_count(text: Column | str) -> Column:
    """Count code points, returning 0 for null."""
    return F.length(null_to_empty(text))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_NON_SPACE_PATTERN))


def is_long_enough(text: Column | str) -> Column:
    """Check whether a text or word has at least ``MIN_TEXT_CHARS`` code points."""
    return F.length(text) >= MIN_TEXT_CHARS


def words(cleaned_text: Column | str) -> Column:
    """Split cleaned text into words, preserving their order."""
    return F.array_remove(F.split(cleaned_text, " "), "")


def significant_words(
    cleaned_text: Column | str, stop_words: Collection[str]
) -> Column:
    """Return the words used for word statistics, excluding short words and stop words."""
    return F.filter(
        F.split(cleaned_text, " "),
        lambda word: is_long_enough(word) & ~equals_any(word, stop_words),
    )


def tokens(cleaned_text: Column | str) -> Column:
    """Tokenise cleaned text for the vectorisers, dropping single-character words."""
    return F.filter(
        F.split(cleaned_text, " "), lambda word: F.length(word) >= MIN_TOKEN_CHARS
    )


def sliding_windows(array_column: str, n: int) -> Column:
    """Return sliding windows over an array as struct(w1, ..., wn), null-padded at the end.

    Exploding these and calling ``window_ngrams`` supports code generation, unlike a lambda.
    """
    size = F.size(array_column)
    return F.arrays_zip(
        *(F.slice(array_column, i, size).alias(f"w{i}") for i in range(1, n + 1))
    )


def window_ngrams(*window: Column | str) -> list[Column]:
    """Return the n-grams starting at a window's first word: 'w1', 'w1 w2', ...; null if incomplete."""
    return list(
        accumulate(
            map(F.concat, window), lambda ngram, word: F.concat(ngram, F.lit(" "), word)
        )
    )

"""Match text against a list of literal terms in a single pass.

The terms are compiled into one trie-structured regex with shared prefixes, so the cost at each
position in the text depends on the alphabet size rather than on the number of terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEVER_MATCH_PATTERN = "(?!)"

# Longer lists use a single regex instead of adding one literal per term to the query plan.
_MAX_LITERALS = 500
# The automaton for a longer pattern could exceed Arrow's regex memory limit.
_MAX_AUTOMATON_CHARS = 4000


def _escape(literal: str) -> str:
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in literal
    )


def build_terms_pattern(terms: Collection[str]) -> str:
    """Build a regex that matches exactly the given terms, or never matches if there are none."""
    sorted_terms = sorted(set(terms))
    if not sorted_terms:
        return _NEVER_MATCH_PATTERN
    if len(sorted_terms) == 1:
        return _escape(sorted_terms[0])
    prefix = commonprefix(sorted_terms)
    suffixes = [term[len(prefix) :] for term in sorted_terms]
    branches = [
        build_terms_pattern(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[:1])
    ]
    return f"{_escape(prefix)}(?:{'|'.join(branches)})"


def find_redundant_terms(terms: Collection[str]) -> set[str]:
    """Return the terms that contain another term and so are redundant for substring matching."""
    term_set = set(terms)
    lengths = {len(term) for term in term_set}
    return {
        term
        for term in term_set
        if any(
            term[start : start + length] in term_set
            for length in lengths
            if length < len(term)
            for start in range(len(term) - length + 1)
        )
    }


def equals_any(text: Column | str, terms: Collection[str]) -> Column:
    """Check whether the text exactly matches any of the terms."""
    if len(terms) > _MAX_LITERALS:
        return F.regexp_like(text, F.lit(rf"\A{build_terms_pattern(terms)}\z"))
    return (F.col(text) if isinstance(text, str) else text).isin(sorted(terms))


def contains_any(text: Column | str, terms: Collection[str]) -> Column:
    """Check whether the text contains any of the terms as a substring."""
    return F.regexp_like(
        text, F.lit(build_terms_pattern(set(terms) - find_redundant_terms(terms)))
    )


def contains_any_vectorized(text: Column | str, terms: Collection[str]) -> Column:
    """Evaluate ``contains_any`` with Arrow for bulk data, at the cost of a Python worker round trip.

    Arrow's automaton reads each byte once, whereas Java tries every branch at every position.
    """
    pattern = build_terms_pattern(set(terms) - find_redundant_terms(terms))
    if not terms or len(pattern) > _MAX_AUTOMATON_CHARS:
        return F.regexp_like(text, F.lit(pattern))

    @F.arrow_udf("boolean")
    def contains_any_udf(batch: pa.Array) -> pa.Array:
        return pc.match_substring_regex(batch, pattern)

    return contains_any_udf(text)


def every_word_in(cleaned_text: Column | str, terms: Collection[str]) -> Column:
    """Check whether the cleaned text has at least one word and all its words are in ``terms``."""
    word_pattern = build_terms_pattern([term for term in terms if " " not in term])
    return F.regexp_like(cleaned_text, F.lit(rf"\A ?(?:{word_pattern}(?: |\z))++\z"))


def find_contained_terms(text: Column | str, terms: Collection[str]) -> Column:
    """Return the distinct terms found in the text, including nested and overlapping matches.

    A regex pass finds at most one term per position, so terms are grouped by how many other terms
    are their prefixes, with one pass per depth.
    """
    term_set = set(terms)
    terms_by_depth = defaultdict(list, {0: []})
    for term in term_set:
        terms_by_depth[
            sum(term[:end] in term_set for end in range(1, len(term)))
        ].append(term)
    matches = [
        F.regexp_extract_all(
            text, F.lit(f"(?=({build_terms_pattern(terms_by_depth[depth])}))"), 1
        )
        for depth in sorted(terms_by_depth)
    ]
    return F.array_distinct(F.concat(*matches))

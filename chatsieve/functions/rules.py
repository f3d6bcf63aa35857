"""Two rule-based classifiers, each a single CASE expression that returns the first match.

They are similar but intentionally different. The preprocessing relevance filter uses only the
cleaned text. The live classifier also uses the text with punctuation, so protected phrases require
an exact match, and keywords containing spaces or punctuation can match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.functions.matching import (
    contains_any,
    contains_any_vectorized,
    equals_any,
    every_word_in,
)
from chatsieve.functions.scalars import lookup
from chatsieve.functions.text import is_long_enough

# Labels from either classifier that mark a message as relevant.
RELEVANT_LABELS = (
    "protected_phrase",
    "delivery_and_operator",
    "delivery_related",
    "operator_request",
    "long_phrase",
)

# Fixed confidence score for each query type.
TYPE_CONFIDENCE = {
    "too_short": 1.0,
    "protected_phrase": 1.0,
    "exact_greeting": 1.0,
    "all_non_informative": 1.0,
    "delivery_and_operator": 0.95,
    "delivery_related": 0.9,
    "operator_request": 0.85,
    "long_phrase": 0.6,
    "no_relevant_content": 0.8,
}

# A message with more words than this is relevant even without a keyword.
SHORT_PHRASE_WORDS = 4


@dataclass(frozen=True)
class RuleSet:
    """Term lists for one classifier. All terms are lowercase literals, not regex patterns.

    ``delivery`` and ``operator`` are stems matched as substrings. ``protected`` phrases are always
    relevant, and ``non_informative`` words and phrases never are.
    """

    delivery: frozenset[str] = frozenset()
    operator: frozenset[str] = frozenset()
    protected: frozenset[str] = frozenset()
    non_informative: frozenset[str] = frozenset()


def _classify_topic(
    has_delivery: Column, has_operator: Column, cleaned_text: Column | str
) -> Column:
    """Label a message that matched no phrase rule. Each keyword list is searched once."""
    trimmed = F.trim(cleaned_text)
    is_long = F.substring_index(trimmed, " ", SHORT_PHRASE_WORDS) != trimmed
    return (
        F.when(
            has_delivery,
            F.when(has_operator, "delivery_and_operator").otherwise("delivery_related"),
        )
        .when(has_operator, "operator_request")
        .when(is_long, "long_phrase")
        .otherwise("no_relevant_content")
    )


def removal_reason(cleaned_text: Column | str, rules: RuleSet) -> Column:
    """Return why preprocessing keeps or drops a message. Multi-word delivery stems are ignored."""
    trimmed = F.trim(cleaned_text)
    has_delivery = contains_any_vectorized(
        trimmed, [stem for stem in rules.delivery if " " not in stem]
    )
    has_operator = contains_any_vectorized(trimmed, rules.operator)
    return (
        F.when(trimmed == "", "empty_or_not_string")
        .when(equals_any(trimmed, rules.protected), "protected_phrase")
        .when(~is_long_enough(trimmed), "too_short")
        .when(equals_any(trimmed, rules.non_informative), "exact_greeting")
        .when(every_word_in(trimmed, rules.non_informative), "all_non_informative")
        .otherwise(_classify_topic(has_delivery, has_operator, cleaned_text))
    )


def build_search_text(phrase: Column | str, cleaned_text: Column | str) -> Column:
    """Concatenate the phrase and cleaned text for the live classifier's keyword search."""
    return F.concat_ws(" ", phrase, cleaned_text)


def query_type(
    phrase: Column | str, cleaned_text: Column | str, rules: RuleSet
) -> Column:
    """Return the query type assigned by the live classifier."""
    search_text = build_search_text(phrase, cleaned_text)
    has_delivery = contains_any(search_text, rules.delivery)
    has_operator = contains_any(search_text, rules.operator)
    return (
        F.when(equals_any(phrase, rules.protected), "protected_phrase")
        .when(~is_long_enough(cleaned_text), "too_short")
        .when(equals_any(phrase, rules.non_informative), "exact_greeting")
        .when(every_word_in(cleaned_text, rules.non_informative), "all_non_informative")
        .otherwise(_classify_topic(has_delivery, has_operator, cleaned_text))
    )


def is_relevant(label_column: str) -> Column:
    """Check whether the removal reason or query type in ``label_column`` is a relevant label."""
    return F.col(label_column).isin(*RELEVANT_LABELS)


def confidence(type_column: str) -> Column:
    """Look up the confidence score for the query type in ``type_column``."""
    return lookup(type_column, TYPE_CONFIDENCE)

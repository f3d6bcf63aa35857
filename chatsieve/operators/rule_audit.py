"""Audits of the manually maintained keyword lists against the message history.

Each function accepts raw messages or, preferably, the output of ``deduplicate_texts``. Counts include duplicates.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.functions import text
from chatsieve.functions.matching import find_contained_terms, find_redundant_terms
from chatsieve.functions.rules import RuleSet, is_relevant, build_search_text
from chatsieve.functions.scalars import percent
from chatsieve.operators import relevance, triage
from chatsieve.operators.messages import copies, with_cleaned, with_phrase
from chatsieve.operators.ranking import get_top_rows

MAX_KEYWORD_CANDIDATES = 50

_UNMATCHED_TYPES = ("long_phrase", "no_relevant_content")


def compute_classifier_agreement(
    messages: DataFrame, relevance_rules: RuleSet, type_rules: RuleSet
) -> DataFrame:
    """Cross-tabulate the relevance filter's labels against the live classifier's, with one example per pair."""
    # Both labels depend only on the phrase, so classify each distinct phrase once.
    phrases = (
        with_phrase(messages)
        .groupBy("phrase")
        .agg(
            F.sum(copies(messages)).alias("copies"),
            F.min(F.struct("id", "text")).alias("first"),
        )
    )
    return (
        triage.with_type(
            relevance.annotate_relevance(phrases, relevance_rules), type_rules
        )
        .groupBy("removal_reason", "query_type")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_phrases"),
            F.min("first").alias("first"),
        )
        .withColumns(
            {
                "same_relevance": is_relevant("removal_reason")
                == is_relevant("query_type"),
                "example_id": F.col("first.id"),
                "example_text": F.col("first.text"),
            }
        )
        .drop("first")
    )


def count_term_hits(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Count each keyword's matching messages and exclusive matches within its list, and flag redundant keywords."""
    terms_by_kind = {"delivery": rules.delivery, "operator": rules.operator}
    search_text = build_search_text("phrase", "cleaned")
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            find_contained_terms(search_text, terms).alias("found"),
        )
        for kind, terms in terms_by_kind.items()
    ]
    hits = (
        with_cleaned(with_phrase(messages))
        .select(copies(messages).alias("hits"), F.inline(F.array(*matches_by_kind)))
        .withColumn(
            "sole_hits", F.when(F.size("found") == 1, F.col("hits")).otherwise(0)
        )
        .select("kind", F.explode("found").alias("term"), "hits", "sole_hits")
    )
    term_rows = []
    for kind, terms in terms_by_kind.items():
        redundant_terms = find_redundant_terms(terms)
        term_rows += [
            (kind, term, 0, 0, term in redundant_terms) for term in sorted(terms)
        ]
    all_terms = create_local_dataframe(
        messages.sparkSession,
        term_rows,
        "kind string, term string, hits bigint, sole_hits bigint, redundant boolean",
    )
    return (
        hits.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("kind", "term")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("sole_hits").alias("sole_hits"),
            F.bool_or("redundant").alias("redundant"),
        )
    )


def compute_change_impact(
    messages: DataFrame, current_rules: RuleSet, proposed_rules: RuleSet
) -> DataFrame:
    """Count the messages in each query type transition from the current rules to the proposed rules."""
    classified = triage.with_type(
        triage.with_type(messages, current_rules, "old_type"),
        proposed_rules,
        "new_type",
    )
    transitions = classified.groupBy("old_type", "new_type").agg(
        F.sum(copies(messages)).alias("n_rows"), F.min("id").alias("example_id")
    )
    pct_of_old = percent("n_rows", F.sum("n_rows").over(Window.partitionBy("old_type")))
    return transitions.select(
        "old_type", "new_type", "n_rows", pct_of_old.alias("pct_of_old"), "example_id"
    )


def find_keyword_candidates(
    messages: DataFrame,
    rules: RuleSet,
    stop_words: Collection[str],
    n: int = MAX_KEYWORD_CANDIDATES,
) -> DataFrame:
    """Return the most frequent significant words in messages that match no keyword."""
    unmatched_count = F.when(
        F.col("query_type").isin(*_UNMATCHED_TYPES), copies(messages)
    ).otherwise(0)
    word_counts = (
        triage.with_type(messages, rules)
        .withColumns({"unmatched_rows": unmatched_count, "all_rows": copies(messages)})
        .withColumn(
            "word",
            F.explode(F.array_distinct(text.significant_words("cleaned", stop_words))),
        )
        .groupBy("word")
        .agg(
            F.sum("unmatched_rows").alias("unmatched_rows"),
            F.sum("all_rows").alias("all_rows"),
        )
        .filter("unmatched_rows > 0")
    )
    return get_top_rows(word_counts, n, [F.desc("unmatched_rows"), "word"]).select(
        "rank", "word", "unmatched_rows", "all_rows"
    )

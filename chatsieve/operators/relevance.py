"""Relevance filtering and deduplication of messages, with statistics on the removed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once, quote_column
from chatsieve.functions import text
from chatsieve.functions.rules import RuleSet, is_relevant, removal_reason
from chatsieve.functions.scalars import percent
from chatsieve.operators.messages import get_arrival_order, copies, with_cleaned
from chatsieve.operators.ranking import get_top_rows

TOP_REMOVED_TEXTS = 20


def annotate_relevance(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``cleaned``, ``is_relevant`` and ``removal_reason`` (the rule that determined relevance)."""
    classified = with_columns_once(
        with_cleaned(messages), _reason=removal_reason("cleaned", rules)
    )
    relevance_columns = {
        "is_relevant": is_relevant("_reason"),
        "removal_reason": F.col("_reason"),
    }
    return classified.withColumns(relevance_columns).drop("_reason")


def deduplicate_by_cleaned_text(
    annotated: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per cleaned text by ``order`` (default: arrival order), with its total ``copies``.

    Uses an aggregate instead of a window so each task reduces a hot key to one row before the shuffle.
    """
    row = F.struct(
        *(
            quote_column(name)
            for name in annotated.columns
            if name not in ("cleaned", "copies")
        )
    )
    return (
        annotated.groupBy("cleaned")
        .agg(
            F.min_by(row, F.struct(*(order or get_arrival_order(annotated)))).alias(
                "first"
            ),
            F.sum(copies(annotated)).alias("copies"),
        )
        .select("cleaned", "first.*", "copies")
    )


def get_kept_rows(annotated: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return relevant messages deduplicated by cleaned text. Leading and trailing whitespace is significant."""
    deduplicated = deduplicate_by_cleaned_text(annotated.filter("is_relevant"), order)
    return deduplicated.select(
        *(quote_column(name) for name in annotated.columns if name != "copies"),
        "copies",
    )


def get_removed_rows(annotated: DataFrame) -> DataFrame:
    """Return all irrelevant messages, including duplicates."""
    return annotated.filter("not is_relevant")


def filter_and_deduplicate(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the relevant, deduplicated messages, for callers that do not need the removed rows."""
    return get_kept_rows(annotate_relevance(messages, rules))


def kept_texts(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return only the id and cleaned text of the kept rows, which allows a plain hash aggregate."""
    relevant = annotate_relevance(messages, rules).filter("is_relevant")
    return (
        relevant.groupBy("cleaned").agg(F.min("id").alias("id")).select("id", "cleaned")
    )


def reconcile_row_counts(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return a single row with the total, removed, relevant, duplicate and kept message counts."""
    text_counts = (
        with_cleaned(messages)
        .groupBy("cleaned")
        .agg(F.sum(copies(messages)).alias("copies"))
    )
    totals = annotate_relevance(text_counts, rules).agg(
        F.zeroifnull(F.sum("copies")).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(F.col("is_relevant"), F.col("copies")))).alias(
            "n_relevant"
        ),
        F.count_if("is_relevant").alias("n_kept"),
    )
    return totals.selectExpr(
        "n_rows",
        "n_rows - n_relevant AS n_removed",
        "n_relevant",
        "n_relevant - n_kept AS n_duplicates",
        "n_kept",
    )


def count_removal_reasons(removed: DataFrame) -> DataFrame:
    """Return the count and percentage of removed messages per ``removal_reason`` (a low-cardinality key)."""
    counts = removed.groupBy("removal_reason").agg(
        F.sum(copies(removed)).alias("n_rows")
    )
    return counts.withColumn(
        "pct", percent("n_rows", F.sum("n_rows").over(Window.partitionBy()))
    )


def get_top_removed_texts(removed: DataFrame, n: int = TOP_REMOVED_TEXTS) -> DataFrame:
    """Return the most frequent raw texts among removed messages. Blank texts are dropped after ranking."""
    counts = removed.groupBy(text.null_to_empty("text").alias("text")).agg(
        F.sum(copies(removed)).alias("n_rows"), F.min("id").alias("first_id")
    )
    return (
        get_top_rows(
            counts, n, [F.desc("n_rows"), F.asc_nulls_last("first_id"), "text"]
        )
        .filter(text.strip("text") != "")
        .select("rank", "text", "n_rows")
    )

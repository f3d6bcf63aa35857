"""Profile a raw chat log: text lengths, frequent phrases, n-grams and keywords.

Functions take messages, or preferably the output of ``deduplicate_texts``. Counts include duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.frames import with_columns_once
from chatsieve.functions import text
from chatsieve.functions.scalars import lookup, percent
from chatsieve.operators import word_counts
from chatsieve.operators.messages import copies, with_cleaned, with_phrase
from chatsieve.operators.ranking import get_top_per_group, get_top_rows
from chatsieve.sources import scratch

TOP_PHRASE_COUNT = 20
MAX_LABEL_CHARS = 60

# Number of unigrams (1), bigrams (2) and trigrams (3) to report, and to extract keywords from.
TOP_NGRAMS = {1: 30, 2: 20, 3: 15}
KEYWORD_NGRAMS = {1: 50, 2: 30}


def compute_text_statistics(messages: DataFrame) -> DataFrame:
    """Return one row with the null count and exact text length statistics in characters and words.

    Lengths have low cardinality, so the quantiles are computed from a small frequency table.
    """
    length_counts = messages.groupBy(
        F.isnull("text").alias("is_null"),
        text.char_count("text").alias("chars"),
        text.word_count("text").alias("words"),
    ).agg(F.sum(copies(messages)).alias("n"))
    n = F.col("n")

    def build_length_aggs(unit: str, quantiles: Mapping[str, float]) -> list[Column]:
        return [
            F.min(unit).alias(f"min_{unit}"),
            F.max(unit).alias(f"max_{unit}"),
            (F.sum(n * F.col(unit)) / F.sum(n)).alias(f"mean_{unit}"),
            *(
                F.percentile(unit, q, n).alias(f"{name}_{unit}")
                for name, q in quantiles.items()
            ),
        ]

    n_null = F.zeroifnull(F.sum(F.when(F.col("is_null"), n)))
    return length_counts.agg(
        F.zeroifnull(F.sum(n)).alias("n_rows"),
        n_null.alias("n_null"),
        percent(n_null, F.sum(n)).alias("null_pct"),
        *build_length_aggs("chars", {"q1": 0.25, "median": 0.5, "q3": 0.75}),
        *build_length_aggs("words", {"median": 0.5}),
    )


def top_phrases(messages: DataFrame, n: int = TOP_PHRASE_COUNT) -> DataFrame:
    """Return the most frequent whole messages. The empty phrase is ranked, then filtered out."""
    counts = (
        with_phrase(messages)
        .groupBy("phrase")
        .agg(F.sum(copies(messages)).alias("n_rows"), F.min("id").alias("first_id"))
    )
    label = F.concat(F.substring("phrase", 1, MAX_LABEL_CHARS), F.lit("..."))
    return (
        get_top_rows(counts, n, [F.desc("n_rows"), "first_id"])
        .filter("phrase <> ''")
        .select("rank", "phrase", label.alias("label"), "n_rows")
    )


def _place() -> Column:
    """Encode id and position as one decimal, so ``min`` can use a hash aggregate (a struct needs a sort)."""
    return F.col("id").cast("decimal(19, 0)") * (1 << 31) + F.col("position")


def _copies_as_bigint(messages: DataFrame) -> Column:
    return F.zeroifnull(copies(messages)).cast("bigint").alias("copies")


def explode_ngrams(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per n-gram (n = 1 to 3) of significant words, with its ``ngram`` and ``place``.

    Each text also emits an empty marker n-gram with n = 0, so the same aggregation counts both
    n-grams and texts. Texts that are too short to analyse produce no rows.
    """
    texts = with_cleaned(messages).filter(text.is_long_enough("cleaned"))
    windows = texts.select(
        "id",
        copies(messages).alias("copies"),
        text.significant_words("cleaned", stop_words).alias("words"),
    ).select(
        "id",
        "copies",
        F.posexplode_outer(text.sliding_windows("words", 3)).alias(
            "position", "window"
        ),
    )
    marker = F.when(F.zeroifnull("position") == 0, "")
    ngrams = F.array(marker, *text.window_ngrams("window.w1", "window.w2", "window.w3"))
    return (
        windows.withColumn("place", _place())
        .select("copies", "place", F.posexplode(ngrams).alias("n", "ngram"))
        .filter(F.isnotnull("ngram"))
    )


def count_ngrams(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count the ``occurrences`` of each (n, ngram), with ``first_seen`` to order them by arrival."""
    return (
        explode_ngrams(messages, stop_words)
        .groupBy("n", "ngram")
        .agg(F.sum("copies").alias("occurrences"), F.min("place").alias("first_seen"))
    )


def _count_top_ngram_candidates(
    messages: DataFrame, stop_words: Collection[str], limits: Mapping[int, int]
) -> DataFrame:
    """Like ``count_ngrams``, but prune n-grams too rare to rank within ``limits``. Texts are cleaned once."""
    texts = with_cleaned(messages).filter(text.is_long_enough("cleaned"))
    texts = texts.select(
        F.col("id").cast("bigint"), "cleaned", _copies_as_bigint(messages)
    )
    staged_df = texts if "cleaned" in messages.columns else scratch.materialize(texts)
    return (
        word_counts.count_candidate_ngrams(staged_df, stop_words, limits)
        .groupBy("n", "ngram")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min(_place()).alias("first_seen"),
        )
    )


def _add_pct_of_marker(
    counts: DataFrame, value_col: str, is_marker: Column
) -> DataFrame:
    """Add ``pct`` relative to the marker row's value, then drop that row. For small tables only."""
    total = F.max(F.when(is_marker, F.col(value_col))).over(Window.partitionBy())
    return counts.withColumn("pct", percent(value_col, total)).filter(~is_marker)


def compute_ngram_frequency(
    messages: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return every significant unigram, bigram and trigram with its occurrences per hundred texts."""
    counts = count_ngrams(messages, stop_words).drop("first_seen")
    # Neither branch allows filter pushdown below the aggregate, so they share one scan and shuffle.
    n_texts = counts.agg(F.max(F.when(F.col("n") == 0, F.col("occurrences")))).scalar()
    ngrams = (
        with_columns_once(counts, _is_marker=F.col("n") == 0)
        .filter("not _is_marker")
        .drop("_is_marker")
    )
    return ngrams.withColumn("pct", percent("occurrences", n_texts))


def rank_ngrams(
    counts: DataFrame, limits: Mapping[int, int], tie_breaker: str
) -> DataFrame:
    """Rank n-grams by frequency and keep the top ``limits[n]`` for each n."""
    order = [F.desc("occurrences"), tie_breaker]
    return apply_rank_limits(
        get_top_per_group(counts, max(limits.values()), ["n"], order), limits
    )


def apply_rank_limits(ranked_df: DataFrame, limits: Mapping[int, int]) -> DataFrame:
    """Keep the n-grams whose rank is at most ``limits[n]``."""
    return ranked_df.filter(F.col("rank") <= lookup("n", limits))


def top_ngrams(
    messages: DataFrame,
    stop_words: Collection[str],
    limits: Mapping[int, int] = TOP_NGRAMS,
) -> DataFrame:
    """Return the most frequent n-grams for each n, breaking ties by first occurrence."""
    limits = {0: 1, **limits}
    ranked_df = rank_ngrams(
        _count_top_ngram_candidates(messages, stop_words, limits), limits, "first_seen"
    )
    top_df = ranked_df.select("n", "rank", "ngram", "occurrences")
    return _add_pct_of_marker(top_df, "occurrences", F.col("n") == 0)


def auto_keywords(ranked_ngrams: DataFrame) -> DataFrame:
    """Extract keywords from the top unigrams and bigrams. Expects ranks up to the ``KEYWORD_NGRAMS`` limits."""
    return (
        apply_rank_limits(ranked_ngrams, KEYWORD_NGRAMS)
        .select("n", F.explode(F.split("ngram", " ")).alias("keyword"))
        .groupBy("keyword")
        .agg(
            F.bool_or(F.col("n") == 1).alias("in_top_words"),
            F.bool_or(F.col("n") == 2).alias("in_top_pairs"),
        )
    )


def keyword_hits(messages: DataFrame, keywords: Collection[str]) -> DataFrame:
    """Count the messages that contain each keyword as a substring, ranked by descending hits."""
    phrases = with_phrase(messages).select("phrase", _copies_as_bigint(messages))
    # The empty keyword matches every message, so it provides the total count.
    counts = word_counts.count_keyword_matches(phrases, ["", *keywords])
    hit_rates = _add_pct_of_marker(counts, "hits", F.col("keyword") == "")
    ranked_df = get_top_rows(hit_rates, len(keywords), [F.desc("hits"), "keyword"])
    return ranked_df.select("keyword", "rank", "hits", "pct")

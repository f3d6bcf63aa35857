"""Exact and approximate profiling queries over the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs import explore
from chatsieve.operators import exploration, sketches, topics
from chatsieve.operators.messages import with_phrase
from chatsieve.operators.vectorizer import Corpus
from chatsieve.plans import inputs
from chatsieve.sources import scratch
from chatsieve.sources.tables import Tables


def _derive_keywords(texts: DataFrame, tables: Tables) -> DataFrame:
    ranked_ngrams = exploration.top_ngrams(
        texts, tables.stop_words(), exploration.KEYWORD_NGRAMS
    )
    return exploration.auto_keywords(ranked_ngrams)


def _load_raw_corpus(tables: Tables) -> Corpus:
    return topics.build_weighted_corpus(tables.read_spread("query_log"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the EDA report for the full log and return its metrics, one row per section and item."""
    tables = Tables(spark, data_dir)
    output_dir = scratch.new_folder(spark, "reports")
    return explore.explore_log(
        spark, tables.path("query_log"), tables.stop_words(), output_dir
    )


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null texts and compute exact length statistics in characters and words."""
    return exploration.compute_text_statistics(
        Tables(spark, data_dir).read_spread("query_log")
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent messages, ignoring case and leading or trailing whitespace."""
    return exploration.top_phrases(Tables(spark, data_dir).read_spread("query_log"))


def ngram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all unigrams, bigrams and trigrams after removing stop words and short words."""
    tables = Tables(spark, data_dir)
    return exploration.compute_ngram_frequency(
        inputs.load_log_texts(tables), tables.stop_words()
    )


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 unigrams, 20 bigrams and 15 trigrams after removing stop words and short words."""
    tables = Tables(spark, data_dir)
    return exploration.top_ngrams(inputs.load_log_texts(tables), tables.stop_words())


def auto_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive keywords from the most frequent unigrams and bigrams."""
    tables = Tables(spark, data_dir)
    return _derive_keywords(inputs.load_log_texts(tables), tables)


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages containing each derived keyword (at most 110 keywords)."""
    tables = Tables(spark, data_dir)
    texts = scratch.checkpoint(with_phrase(inputs.load_log_texts(tables)).drop("text"))
    return exploration.keyword_hits(
        texts, [row.keyword for row in _derive_keywords(texts, tables).collect()]
    )


def top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 terms in the raw log by mean TF-IDF weight."""
    return topics.key_terms(_load_raw_corpus(Tables(spark, data_dir)))


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each distinct text in the raw log, with the topic's size and keywords."""
    return topics.label_topics(_load_raw_corpus(Tables(spark, data_dir)))


def topics_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main topics in the raw log, largest first, with size, share and keywords."""
    return topics.topics_by_size(_load_raw_corpus(Tables(spark, data_dir)))


def approx_text_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message length quartiles."""
    return sketches.estimate_length_quartiles(
        Tables(spark, data_dir).read_spread("query_log")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text, unigram and bigram counts for sizing downstream jobs."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_distinct_counts(
        tables.read_spread("query_log"), tables.rules("relevance")
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent unigrams, bigrams and trigrams with bounded error, without counting the long tail."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_frequent_ngrams(
        tables.read_spread("query_log"), tables.stop_words()
    )

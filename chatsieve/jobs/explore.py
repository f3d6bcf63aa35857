"""Exploration job that profiles all rows of a raw log.

Writes the human-readable ``exploration.txt`` and an ``exploration`` table with the same metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from chatsieve.frames import run_concurrently, create_local_dataframe
from chatsieve.functions.text import is_long_enough
from chatsieve.jobs.reports import number, write_report
from chatsieve.operators import exploration, topics
from chatsieve.operators.messages import (
    deduplicate_texts,
    limit_by_id,
    with_cleaned,
    with_phrase,
)
from chatsieve.operators.vectorizer import Corpus, count_documents
from chatsieve.sources import files, scratch
from chatsieve.sources.logs import read_log
from chatsieve.sources.outputs import manifest, save_table

log = logging.getLogger(__name__)

MANIFEST = "exploration.json"
REPORT = "exploration.txt"
FIGURES = "exploration"

REPORTED_KEY_TERMS = 20
REPORTED_KEYWORDS = 25

_METRICS_SCHEMA = "section string, item string, rank int, value double, pct double"
_NGRAM_SECTIONS = {1: "word", 2: "bigram", 3: "trigram"}


@dataclass(frozen=True)
class _ReportData:
    """Collected results for the report. Each list holds the top N rows in rank order."""

    statistics: Row
    phrases: list[Row]
    ngrams: list[Row]
    n_keywords: int
    hits: list[Row]
    key_terms: list[Row]
    topics: list[Row]


def _collect_ranked(ranked_df: DataFrame) -> list[Row]:
    return sorted(ranked_df.collect(), key=lambda row: row.rank)


def _analyze_words(
    texts: DataFrame, stop_words: Collection[str]
) -> tuple[list[Row], int, list[Row]]:
    rank_limits = exploration.TOP_NGRAMS | exploration.KEYWORD_NGRAMS
    ranked_ngrams = scratch.checkpoint(
        exploration.top_ngrams(texts, stop_words, rank_limits)
    )
    keywords = [
        row.keyword for row in exploration.auto_keywords(ranked_ngrams).collect()
    ]
    return (
        _collect_ranked(
            exploration.apply_rank_limits(ranked_ngrams, exploration.TOP_NGRAMS)
        ),
        len(keywords),
        _collect_ranked(exploration.keyword_hits(texts, keywords))[:REPORTED_KEYWORDS],
    )


def _extract_topics(corpus: Corpus) -> list[Row]:
    return [
        row
        for row in _collect_ranked(topics.topics_by_size(corpus))
        if row.keywords and row.topic_size
    ]


def _fit_or_skip(section_name: str, fit: Callable[[], list[Row]]) -> list[Row]:
    """Fit a section's model. If it fails or returns no rows, log a warning and skip the section."""
    try:
        rows, reason = fit(), "too few texts or shared terms"
    except (ValueError, ArithmeticError, PySparkException, Py4JJavaError) as error:
        rows, reason = [], str(error)
    if not rows:
        log.warning("The report has no %s: %.300s", section_name, reason)
    return rows


def _analyze_terms_and_topics(texts: DataFrame) -> list[list[Row]]:
    documents = texts.filter(is_long_enough("cleaned")).select("cleaned", "copies")
    corpus = Corpus(documents, count_documents(documents)).with_term_counts()
    return run_concurrently(
        texts.sparkSession,
        lambda: _fit_or_skip(
            "key terms",
            lambda: _collect_ranked(topics.key_terms(corpus, REPORTED_KEY_TERMS)),
        ),
        lambda: _fit_or_skip("topics", lambda: _extract_topics(corpus)),
    )


def _analyze_messages(messages: DataFrame, stop_words: Collection[str]) -> _ReportData:
    """Scan, deduplicate and clean the log once, then compute every section from the result."""
    texts = scratch.materialize(
        with_cleaned(with_phrase(deduplicate_texts(messages.select("id", "text"))))
    )
    statistics, phrases, word_results, terms_and_topics = run_concurrently(
        messages.sparkSession,
        lambda: exploration.compute_text_statistics(texts).first(),
        lambda: _collect_ranked(exploration.top_phrases(texts)),
        lambda: _analyze_words(texts, stop_words),
        lambda: _analyze_terms_and_topics(texts),
    )
    return _ReportData(statistics, phrases, *word_results, *terms_and_topics)


def _build_metric_rows(report: _ReportData) -> list[tuple]:
    return [
        *(
            ("stats", item, None, value, None)
            for item, value in report.statistics.asDict().items()
        ),
        *(("phrase", row.phrase, row.rank, row.n_rows, None) for row in report.phrases),
        *(
            (_NGRAM_SECTIONS[row.n], row.ngram, row.rank, row.occurrences, row.pct)
            for row in report.ngrams
        ),
        *(
            ("tfidf", row.term, row.rank, row.mean_weight, None)
            for row in report.key_terms
        ),
        ("keyword_count", "auto_keywords", None, report.n_keywords, None),
        *(("keyword", row.keyword, row.rank, row.hits, row.pct) for row in report.hits),
    ]


def _format_sections(report: _ReportData) -> dict[str, list[str]]:
    stats = report.statistics

    def format_length_stats(suffix: str) -> list[str]:
        metric_names = [name for name in stats.asDict() if name.endswith(suffix)]
        return [
            f"{name.removesuffix(suffix)}: {number(stats[name], 1)}"
            for name in metric_names
        ]

    def format_ngrams(n: int) -> list[str]:
        return [
            f"{row.rank:2}. {row.ngram}: {number(row.occurrences)} ({number(row.pct, 1)} per 100 texts)"
            for row in report.ngrams
            if row.n == n
        ]

    return {
        "Messages": [
            f"Rows: {number(stats.n_rows)}",
            f"Without a text: {number(stats.n_null)} ({number(stats.null_pct, 2)} %)",
        ],
        "Length in characters": format_length_stats("_chars"),
        "Length in words": format_length_stats("_words"),
        "Most frequent messages": [
            f"{row.rank:2}. {row.label!r}: {number(row.n_rows)}"
            for row in report.phrases
        ],
        "Most frequent words": format_ngrams(1),
        "Most frequent word pairs": format_ngrams(2),
        "Most frequent word triples": format_ngrams(3),
        "Key terms by mean TF-IDF weight": [
            f"{row.rank:2}. {row.term}: {number(row.mean_weight, 4)}"
            for row in report.key_terms
        ],
        "Topics, largest first": [
            f"Topic {row.topic}: {number(row.topic_size)} texts ({number(row.topic_pct, 1)} %): "
            + ", ".join(row.keywords)
            for row in report.topics
        ],
        f"Messages per automatic keyword ({report.n_keywords} keywords found)": [
            f"{row.rank:2}. {row.keyword}: {number(row.hits)} ({number(row.pct, 1)} %)"
            for row in report.hits
        ],
    }


def explore_messages(
    messages: DataFrame, stop_words: Collection[str], output_dir: str
) -> DataFrame:
    """Write the exploration report for a DataFrame of messages and return its metrics."""
    spark = messages.sparkSession
    report = _analyze_messages(messages, stop_words)
    with manifest(spark, files.join(output_dir, MANIFEST)) as metadata:
        metadata["n_rows"] = report.statistics.n_rows
        write_report(
            spark,
            files.join(output_dir, REPORT),
            "Exploration of the log",
            _format_sections(report),
        )
        metrics = create_local_dataframe(
            spark, _build_metric_rows(report), _METRICS_SCHEMA
        )
        return save_table(metrics.coalesce(1), files.join(output_dir, FIGURES))


def explore_log(
    spark: SparkSession,
    log_path: str,
    stop_words: Collection[str],
    output_dir: str,
    sample_size: int | None = None,
) -> DataFrame:
    """Write the report for a log file or directory, optionally using only the first ``sample_size`` rows."""
    messages = read_log(spark, log_path, output_dir)
    if sample_size is not None:
        messages = limit_by_id(messages, sample_size)
    return explore_messages(messages, stop_words, output_dir)

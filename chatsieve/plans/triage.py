"""Rule-based triage of incoming queries, and audits of the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs import answer
from chatsieve.jobs.incremental import DailyTriageStore
from chatsieve.operators import rule_audit, triage
from chatsieve.plans import inputs
from chatsieve.sources import scratch
from chatsieve.sources.tables import Tables


def _classify_incoming_queries(tables: Tables) -> DataFrame:
    """Classify every incoming row. Deduplication happens downstream to avoid shuffling the text."""
    return triage.classify(
        tables.read_spread("incoming_queries"), tables.rules("query_type")
    )


def classify_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, confidence and relevance of each incoming query."""
    classified = _classify_incoming_queries(Tables(spark, data_dir))
    return classified.select("id", "query_type", "confidence", "is_relevant").distinct()


def answer_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming query with its type name, priority and template response."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "answers")
    return answer.answer_queries(
        tables.read("incoming_queries"), inputs.load_playbook(tables), folder
    )


def query_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each incoming query's classification as a human-readable card."""
    tables = Tables(spark, data_dir)
    classified = _classify_incoming_queries(tables).select(
        "id", "query_type", "confidence", "is_relevant", "is_empty"
    )
    enriched = triage.with_catalogue(classified.distinct(), tables.read("query_types"))
    return triage.with_card(enriched).select("id", "card")


def triage_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming queries by priority and type to summarize the support workload."""
    tables = Tables(spark, data_dir)
    return triage.workload(
        _classify_incoming_queries(tables),
        tables.read("query_types"),
        tables.read("answer_templates"),
    )


def priority_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all relevant incoming queries in a single priority queue."""
    tables = Tables(spark, data_dir)
    return triage.worklist(
        _classify_incoming_queries(tables), tables.read("query_types")
    )


def daily_triage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming query counts into the log's stored daily counts and return the updated table."""
    tables = Tables(spark, data_dir)
    store = DailyTriageStore(
        spark, scratch.new_folder(spark, "daily"), tables.rules("query_type")
    )
    store.load_history(tables.read_spread("query_log"))
    store.add(tables.read("incoming_queries"))
    return store.counts(tables.read("query_types"))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement between the relevance filter and the production classifier on the log."""
    tables = Tables(spark, data_dir)
    return rule_audit.compute_classifier_agreement(
        tables.read_spread("query_log"),
        tables.rules("relevance"),
        tables.rules("query_type"),
    )


def rule_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log matches per production classifier keyword, and how often it is its category's only match."""
    tables = Tables(spark, data_dir)
    return rule_audit.count_term_hits(
        inputs.load_log_texts(tables), tables.rules("query_type")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how log messages would be reclassified if the draft rules were deployed."""
    tables = Tables(spark, data_dir)
    current_rules = tables.rules("query_type")
    draft_rules = tables.rules("draft")
    return rule_audit.compute_change_impact(
        inputs.load_log_texts(tables), current_rules, draft_rules
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords from log messages that match no existing keyword."""
    tables = Tables(spark, data_dir)
    return rule_audit.find_keyword_candidates(
        inputs.load_log_texts(tables), tables.rules("query_type"), tables.stop_words()
    )

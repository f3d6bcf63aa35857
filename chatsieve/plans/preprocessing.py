"""Preprocess raw messages and uploaded files into the kept and removed tables."""

from __future__ import annotations

from statistics import median_high

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.jobs import ingest, preprocess
from chatsieve.jobs.incremental import MessageStore
from chatsieve.operators import relevance
from chatsieve.operators.messages import with_text_forms
from chatsieve.plans import inputs
from chatsieve.sources import exports, scratch
from chatsieve.sources.tables import Tables

_ANNOTATED_COLUMNS = (
    "id",
    "text",
    "datetime",
    "cleaned",
    "is_relevant",
    "removal_reason",
)


def _load_export_records(tables: Tables) -> DataFrame:
    return exports.split_files(tables.read("log_exports"))


def _load_removed_texts(tables: Tables) -> DataFrame:
    return relevance.get_removed_rows(
        relevance.annotate_relevance(
            inputs.load_log_texts(tables), tables.rules("relevance")
        )
    )


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into typed records, flagging malformed records as rejected."""
    records = _load_export_records(Tables(spark, data_dir))
    outputs = ingest.ingest_records(records, scratch.new_folder(spark, "ingest"))
    accepted = outputs.accepted.withColumn("rejected", F.lit(False))
    rejected = outputs.quarantined.withColumn("rejected", F.lit(True))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "file_name", "record_no", "rejected", "id", "text", "datetime"
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's text column and its counts of parsed records, malformed records and nulls."""
    return exports.audit_files(_load_export_records(Tables(spark, data_dir)))


def preprocess_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the uploaded CSV files, write the kept and removed rows as CSV, and return both."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "preprocess")
    outputs = preprocess.preprocess_records(
        _load_export_records(tables), tables.rules("relevance"), folder
    )
    return outputs.all_rows().select(*exports.POSITION_COLUMNS, *_ANNOTATED_COLUMNS)


def preprocess_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the log, write the tables and reports, and return the kept and removed rows."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "preprocess")
    outputs = preprocess.preprocess_log(
        spark, tables.path("query_log"), tables.rules("relevance"), folder
    )
    return outputs.all_rows()


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized forms of each log message with its character and word counts."""
    normalized = with_text_forms(Tables(spark, data_dir).read_spread("query_log"))
    return normalized.select("id", "phrase", "cleaned", "words", "n_chars", "n_words")


def classify_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each log message with its relevance and the rule that determined it."""
    tables = Tables(spark, data_dir)
    annotated = relevance.annotate_relevance(
        tables.read_spread("query_log"), tables.rules("relevance")
    )
    return annotated.select("id", "cleaned", "is_relevant", "removal_reason")


def dedup_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate relevant messages by cleaned text, keeping the first row and an occurrence count."""
    deduplicated = inputs.load_kept_messages(Tables(spark, data_dir))
    return deduplicated.select(
        "cleaned", "id", "text", "datetime", "removal_reason", "copies"
    )


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows removed as irrelevant, dropped as duplicates, and kept."""
    tables = Tables(spark, data_dir)
    return relevance.reconcile_row_counts(
        tables.read_spread("query_log"), tables.rules("relevance")
    )


def removal_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed messages by removal reason."""
    return relevance.count_removal_reasons(_load_removed_texts(Tables(spark, data_dir)))


def top_removed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent removed messages, to check that the filter drops nothing useful."""
    return relevance.get_top_removed_texts(_load_removed_texts(Tables(spark, data_dir)))


def merge_new_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming queries into the log's stored kept table and return the updated table."""
    tables = Tables(spark, data_dir)
    store = MessageStore(
        spark, scratch.new_folder(spark, "messages"), tables.rules("relevance")
    )
    store.load_history(tables.read_spread("query_log"))
    store.add(tables.read("incoming_queries"))
    return store.kept().drop(*exports.POSITION_COLUMNS, *exports.EXTRAS_COLUMNS)


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log's stored tables from uploads in two batches and return each record's outcome."""
    tables = Tables(spark, data_dir)
    store = MessageStore(
        spark, scratch.new_folder(spark, "messages"), tables.rules("relevance")
    )
    store.load_history(tables.read_spread("query_log"))
    uploads = tables.read("log_exports")
    # Split the batches at the median of a small sample of file names. Any split point gives the same result.
    sampled_files = (
        uploads.select("file_name").orderBy(F.xxhash64("file_name")).limit(15).collect()
    )
    is_first_batch = F.col("file_name") < median_high(
        [row.file_name for row in sampled_files] or [""]
    )
    for batch_filter in (is_first_batch, ~is_first_batch):
        store.add_records(exports.split_files(uploads.filter(batch_filter)))
    return store.outcomes()

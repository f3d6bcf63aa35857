"""Streaming ingestion of messages and uploads. Writes are idempotent: a replayed batch overwrites its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chatsieve.frames import cached
from chatsieve.functions.rules import RuleSet
from chatsieve.jobs.incremental import ANNOTATED_SCHEMA
from chatsieve.operators import relevance
from chatsieve.sources import exports, files
from chatsieve.sources.batches import BatchedTable
from chatsieve.sources.tables import MESSAGE_SCHEMA
from chatsieve.streaming.feed import StreamJob, stream_file_paths

_KEPT_SCHEMA = f"cleaned string, {MESSAGE_SCHEMA}, removal_reason string, copies bigint"
_RECORD_SCHEMA = (
    f"{exports.POSITION_SCHEMA}, {ANNOTATED_SCHEMA}, {exports.EXTRAS_SCHEMA}"
)


def preprocess(feed: DataFrame, rules: RuleSet, folder: str) -> StreamJob:
    """Split the feed into ``removed`` and ``kept``, which holds the lowest id and count of each relevant text."""
    spark = feed.sparkSession
    kept = BatchedTable(
        spark,
        files.join(folder, "kept"),
        _KEPT_SCHEMA,
        relevance.deduplicate_by_cleaned_text,
    )
    removed = BatchedTable(spark, files.join(folder, "removed"), ANNOTATED_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as annotated:
            removed.write(batch_id, relevance.get_removed_rows(annotated))
            kept.write(batch_id, relevance.get_kept_rows(annotated).drop("is_relevant"))

    writer = relevance.annotate_relevance(feed, rules).writeStream.foreachBatch(
        write_batch
    )
    return StreamJob(
        spark, writer, folder, {"kept": kept.read, "removed": removed.read}
    )


def _ingest(
    source: DataFrame,
    to_records: Callable[[DataFrame], DataFrame],
    rules: RuleSet,
    folder: str,
) -> StreamJob:
    spark = source.sparkSession
    messages = BatchedTable(spark, files.join(folder, "messages"), _RECORD_SCHEMA)
    quarantine = BatchedTable(
        spark, files.join(folder, "quarantine"), exports.QUARANTINE_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            relevance.annotate_relevance(
                exports.parse_records(to_records(batch_df)), rules
            )
        ) as parsed:
            messages.write(batch_id, exports.accepted(parsed))
            quarantine.write(batch_id, exports.rejected(parsed))

    tables = {"messages": messages.read, "quarantine": quarantine.read}
    return StreamJob(
        spark, source.writeStream.foreachBatch(write_batch), folder, tables
    )


def ingest_uploads(uploads: DataFrame, rules: RuleSet, folder: str) -> StreamJob:
    """Ingest a stream of (file_name, content) into annotated ``messages`` and a ``quarantine`` table."""
    return _ingest(uploads, exports.split_files, rules, folder)


def watch_uploads(
    spark: SparkSession, upload_folder: str, rules: RuleSet, folder: str
) -> StreamJob:
    """Ingest CSV files of any size like ``ingest_uploads``. Files must be moved into the upload folder atomically."""

    def read_records(batch_df: DataFrame) -> DataFrame:
        return exports.read_folder(
            spark, upload_folder, only=[row.path for row in batch_df.collect()]
        )

    return _ingest(stream_file_paths(spark, upload_folder), read_records, rules, folder)

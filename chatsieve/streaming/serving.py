"""Serve queries as they arrive. Each micro-batch is written exactly once, even across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatsieve.jobs.answer import Playbook
from chatsieve.operators import triage
from chatsieve.operators.scoring import PREDICTION_COLUMNS, ClusterModel
from chatsieve.sources import files
from chatsieve.sources.batches import BatchedTable
from chatsieve.streaming.feed import StreamJob, deduplicate_by_id

_PREDICTION_SCHEMA = "id bigint, query_cleaned string, cluster_id bigint, confidence double, error string"


def answer_queries(feed: DataFrame, playbook: Playbook, folder: str) -> StreamJob:
    """Maintain the ``answers`` table, deduplicating redelivered queries by id."""
    # Classify before deduplicating to avoid shuffling the text column.
    classified = triage.classify(feed, playbook.rules).select(
        "id", "datetime", "query_type", "confidence", "is_relevant"
    )
    prioritised = triage.with_catalogue(
        deduplicate_by_id(classified), playbook.catalogue
    )
    answers = triage.with_response(prioritised, playbook.templates).select(
        *classified.columns, "priority", "response"
    )
    spark = feed.sparkSession
    path = files.join(folder, "answers")
    writer = answers.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        writer,
        folder,
        {"answers": lambda: spark.read.schema(answers.schema).parquet(path)},
    )


def predict_clusters(feed: DataFrame, model: ClusterModel, folder: str) -> StreamJob:
    """Maintain the ``predictions`` table with one row per input row. The job is stateless.

    Each micro-batch is scored as a static DataFrame, which supports vocabularies too large to broadcast.
    """
    predictions = BatchedTable(
        feed.sparkSession, files.join(folder, "predictions"), _PREDICTION_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.write(
            batch_id, model.predict(batch_df).select("id", *PREDICTION_COLUMNS)
        )

    writer = feed.writeStream.foreachBatch(write_batch)
    return StreamJob(
        feed.sparkSession, writer, folder, {"predictions": predictions.read}
    )

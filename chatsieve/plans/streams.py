"""Run each streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.plans import inputs
from chatsieve.sources import exports, scratch
from chatsieve.sources.tables import SCHEMAS, Tables, repartition_if_needed
from chatsieve.streaming import intake, monitoring, serving
from chatsieve.streaming.feed import read_feed


def _read_stream(tables: Tables, table_name: str = "incoming_queries") -> DataFrame:
    path = tables.path(table_name)
    return repartition_if_needed(
        read_feed(tables.spark, path, SCHEMAS[table_name]), path
    )


def stream_answer_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one answer per distinct query in the feed."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    job = serving.answer_queries(
        _read_stream(tables), inputs.load_playbook(tables), folder
    )
    return job.catch_up().table("answers")


def stream_predict_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a cluster for each row of the feed using the deployed model."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    job = serving.predict_clusters(
        _read_stream(tables), inputs.load_deployed_model(tables), folder
    )
    return job.catch_up().table("predictions")


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's relevant messages, deduplicated by cleaned text across all micro-batches."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    job = intake.preprocess(_read_stream(tables), tables.rules("relevance"), folder)
    return job.catch_up().table("kept")


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files and return the accepted records with their relevance labels."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    job = intake.ingest_uploads(
        _read_stream(tables, "log_exports"), tables.rules("relevance"), folder
    )
    return job.catch_up().table("messages").drop("cleaned", *exports.EXTRAS_COLUMNS)


def stream_hourly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct queries in the feed by hour and query type."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    rules = tables.rules("query_type")
    catalogue = tables.read("query_types")
    job = monitoring.track_hourly_types(_read_stream(tables), rules, catalogue, folder)
    return job.catch_up().table("hourly_counts")


def stream_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unigrams, bigrams and trigrams in the feed."""
    tables = Tables(spark, data_dir)
    folder = scratch.new_folder(spark, "stream")
    job = monitoring.top_ngrams(_read_stream(tables), tables.stop_words(), folder)
    return job.catch_up().table("top_ngrams")

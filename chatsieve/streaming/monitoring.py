"""Streaming aggregations over the feed. Totals are held in state; each micro-batch emits those it updated."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.rules import RuleSet
from chatsieve.functions.scalars import utc_hour
from chatsieve.operators import exploration, triage
from chatsieve.sources import files
from chatsieve.sources.batches import BatchedTable
from chatsieve.streaming.feed import StreamJob, deduplicate_by_id


def _get_latest_totals(rows: DataFrame) -> DataFrame:
    """Return the latest total per hour and query type. Totals never decrease, so this is the maximum."""
    return rows.groupBy("hour_start", "query_type").agg(
        F.max("n_queries").alias("n_queries")
    )


def track_hourly_types(
    feed: DataFrame, rules: RuleSet, catalogue: DataFrame, folder: str
) -> StreamJob:
    """Maintain ``hourly_counts``: distinct queries per UTC hour and type. Late data updates its event-time hour."""
    spark = feed.sparkSession
    schema = "hour_start timestamp, query_type string, n_queries bigint"
    counts_table = BatchedTable(
        spark, files.join(folder, "hourly_counts"), schema, _get_latest_totals
    )
    classified = triage.with_type(feed.filter(F.isnotnull("datetime")), rules).select(
        "id", utc_hour("datetime").alias("hour_start"), "query_type"
    )
    totals = (
        deduplicate_by_id(classified)
        .groupBy("hour_start", "query_type")
        .agg(F.count("*").alias("n_queries"))
    )

    def read_hourly_counts() -> DataFrame:
        enriched = triage.with_catalogue(counts_table.read(), catalogue)
        return enriched.select("hour_start", "query_type", "priority", "n_queries")

    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda updated_counts, batch_id: counts_table.write(batch_id, updated_counts)
    )
    return StreamJob(spark, writer, folder, {"hourly_counts": read_hourly_counts})


def top_ngrams(feed: DataFrame, stop_words: Collection[str], folder: str) -> StreamJob:
    """Maintain ``top_ngrams``: the exact top-k unigrams, bigrams and trigrams since the stream started.

    Counts never decrease, so the new top-k can only contain n-grams from the previous top-k and those
    updated by the batch. The work per batch does not grow with the total number of n-grams seen.
    """
    spark = feed.sparkSession
    schema = "n int, rank int, ngram string, occurrences bigint"
    rankings_table = BatchedTable(spark, files.join(folder, "top_ngrams"), schema)
    totals = (
        exploration.explode_ngrams(feed, stop_words)
        .filter("n > 0")
        .groupBy("n", "ngram")
        .agg(F.count("*").alias("occurrences"))
    )

    def get_top_ngrams(counts: DataFrame) -> DataFrame:
        return exploration.rank_ngrams(counts, exploration.TOP_NGRAMS, "ngram")

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = (
            get_top_ngrams(updated_counts)
            .unionByName(rankings_table.read_newest(batch_id - 1))
            .groupBy("n", "ngram")
            .agg(F.max("occurrences").alias("occurrences"))
        )
        rankings_table.write(batch_id, get_top_ngrams(candidates))

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob(spark, writer, folder, {"top_ngrams": rankings_table.read_newest})

"""Cluster model scoring: predictions, cluster profiles, and drift and coverage monitoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.functions import cards, text
from chatsieve.functions.scalars import percent, utc_day
from chatsieve.operators.centres import ClusterCentres
from chatsieve.operators.messages import with_cleaned
from chatsieve.operators.ranking import get_top_per_group, get_top_scores
from chatsieve.operators.vectorizer import Vectorizer
from chatsieve.sources import scratch

EXAMPLES_PER_CLUSTER = 3
REVIEW_EXAMPLE_COUNT = 10
TOP_UNKNOWN_TOKENS = 5
NOT_AVAILABLE = "N/A"

PROFILE_SCHEMA = "cluster_id bigint, size bigint, percentage double, keywords string, examples string"
PREDICTION_COLUMNS = ("query_cleaned", "cluster_id", "confidence", "error")


@dataclass(frozen=True)
class ClusterModel:
    """A vectorizer and the cluster centres in its feature space."""

    vectorizer: Vectorizer
    centres: ClusterCentres

    def assign(self, texts: DataFrame) -> DataFrame:
        """Add ``vector``, ``cluster_id``, ``sq_distance`` and ``cosine`` for each row's text."""
        return self.centres.assign(self.vectorizer.transform(texts))

    def predict(self, queries: DataFrame) -> DataFrame:
        """Add the ``PREDICTION_COLUMNS``. Empty queries get an ``error`` and a null ``cluster_id``."""
        is_empty = F.col("cleaned") == ""
        confidence = F.greatest(
            F.least((F.col("cosine") + 1) / 2, F.lit(1.0)), F.lit(0.0)
        )
        return self.assign(queries).withColumns(
            {
                "query_cleaned": F.col("cleaned"),
                "cluster_id": F.when(~is_empty, F.col("cluster_id")),
                "confidence": F.when(is_empty, 0.0).otherwise(confidence),
                "error": F.when(is_empty, cards.EMPTY_QUERY),
            }
        )


def build_keyword_table(
    spark: SparkSession,
    centres: ClusterCentres,
    vectorizer: Vectorizer,
    skip_zeros: bool = False,
) -> DataFrame:
    """Build a table with the ``cluster_id`` and ``keywords`` array of each cluster centre."""
    rows = zip(centres.cluster_ids.tolist(), centres.keywords(vectorizer, skip_zeros))
    return create_local_dataframe(
        spark, list(rows), "cluster_id bigint, keywords array<string>"
    )


def profile_clusters(
    assignments: DataFrame, texts: DataFrame, keywords: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the size, percentage and first few texts of each cluster from ``build_keyword_table``.

    ``assignments`` has the unique join ``key`` and cluster_id and is read twice; ``texts`` has ``key`` and cleaned.
    """
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("size"))
    example_keys = get_top_per_group(
        assignments.select("cluster_id", key),
        EXAMPLES_PER_CLUSTER,
        ["cluster_id"],
        [key],
    )
    examples = texts.join(F.broadcast(example_keys), key).select(
        "cluster_id", F.struct("rank", "cleaned").alias("example")
    )
    clusters = (
        keywords.unionByName(sizes, allowMissingColumns=True)
        .unionByName(examples, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.zeroifnull(F.sum("size")).alias("size"),
            F.max("keywords").alias("keywords"),
            F.sort_array(F.collect_list("example"))["cleaned"].alias("examples"),
        )
    )
    size_pct = percent("size", F.sum("size").over(Window.partitionBy()))
    return clusters.select(
        "cluster_id",
        "size",
        F.coalesce(size_pct, F.lit(0.0)).alias("percentage"),
        *(
            F.when(F.size(name) > 0, F.array_join(name, separator))
            .otherwise(NOT_AVAILABLE)
            .alias(name)
            for name, separator in (("keywords", ", "), ("examples", " | "))
        ),
    )


def with_card(predictions: DataFrame, cluster_profile: DataFrame | None) -> DataFrame:
    """Add a human-readable ``card`` to each prediction, including its cluster profile if available."""
    if cluster_profile is None:
        return predictions.withColumn("card", cards.format_cluster_card(F.lit(None)))
    sections = cluster_profile.select(
        "cluster_id", cards.format_profile_section().alias("_section")
    )
    enriched = predictions.join(
        scratch.broadcast_if_small(sections), "cluster_id", "left"
    )
    return enriched.withColumn(
        "card", cards.format_cluster_card(F.col("_section"))
    ).drop("_section")


def select_review_examples(
    assignments: DataFrame, n: int = REVIEW_EXAMPLE_COUNT
) -> DataFrame:
    """Select each cluster's ``n`` 'best' and ``n`` 'worst' members by cosine similarity, excluding zero vectors."""
    scored = assignments.select(
        "cluster_id",
        "id",
        "cleaned",
        "cosine",
        (F.size("vector.indices") > 0).alias("has_terms"),
    )
    scores_by_side = F.create_map(
        F.lit("best"), F.col("cosine"), F.lit("worst"), -F.col("cosine")
    )
    candidates = (
        scratch.checkpoint(scored)
        .filter("has_terms")
        .select("*", F.explode(scores_by_side).alias("side", "score"))
    )
    return get_top_scores(
        candidates, n, "score", "id", groups=["cluster_id", "side"]
    ).select("cluster_id", "side", "rank", "id", "cleaned", "cosine")


def compute_type_crosstab(predictions: DataFrame) -> DataFrame:
    """Cross-tabulate clusters against rule-based query types. ``predictions`` must include ``query_type``."""
    crosstab = (
        predictions.filter(F.isnull("error"))
        .groupBy("id", "cluster_id", "query_type")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("cluster_id", "query_type")
        .agg(
            F.count("*").alias("n_queries"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    pct_columns = [
        percent(
            "n_queries", F.sum("n_queries").over(Window.partitionBy(partition_col))
        ).alias(name)
        for name, partition_col in (
            ("pct_of_cluster", "cluster_id"),
            ("pct_of_type", "query_type"),
        )
    ]
    return crosstab.select(
        "cluster_id", "query_type", "n_queries", *pct_columns, "mean_confidence"
    )


def compute_cluster_drift(
    history: DataFrame, feed: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compare each cluster's distinct query count, percentage and mean confidence between history and feed."""
    source_filters = {"log": ~F.col("in_feed"), "feed": F.col("in_feed")}
    queries = history.withColumn("in_feed", F.lit(False)).unionByName(
        feed.withColumn("in_feed", F.lit(True))
    )
    # Score before deduplicating by id to avoid shuffling the text columns.
    scored = (
        model.predict(queries)
        .filter(F.isnull("error"))
        .select("in_feed", "id", "cluster_id", "confidence")
        .dropDuplicates(["in_feed", "id"])
    )
    cluster_id_rows = [
        (cluster_id,) for cluster_id in model.centres.cluster_ids.tolist()
    ]
    totals = (
        create_local_dataframe(
            history.sparkSession, cluster_id_rows, "cluster_id bigint"
        )
        .unionByName(scored, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            *(
                F.count_if(condition).alias(f"{source}_queries")
                for source, condition in source_filters.items()
            ),
            *(
                F.avg(F.when(condition, F.col("confidence"))).alias(
                    f"{source}_confidence"
                )
                for source, condition in source_filters.items()
            ),
        )
    )
    pct_columns = [
        F.coalesce(
            percent(
                f"{source}_queries",
                F.sum(f"{source}_queries").over(Window.partitionBy()),
            ),
            F.lit(0.0),
        ).alias(f"{source}_pct")
        for source in source_filters
    ]
    return totals.select(
        "cluster_id",
        "log_queries",
        "feed_queries",
        *pct_columns,
        "log_confidence",
        "feed_confidence",
    )


def compute_vocabulary_coverage(
    feed: DataFrame, vectorizer: Vectorizer, n: int = TOP_UNKNOWN_TOKENS
) -> DataFrame:
    """Compute vocabulary coverage of distinct queries and the top out-of-vocabulary tokens per UTC day."""
    # Deduplication partitions the queries by id, so per-query token counts need no extra shuffle.
    queries = with_cleaned(
        feed.select("id", "text", utc_day("datetime").alias("day")).dropDuplicates(
            ["id"]
        )
    )
    tokens = queries.select(
        "day", "id", F.explode_outer(text.tokens("cleaned")).alias("feature_name")
    )
    unknown_token = F.when(F.isnull("feature_index"), F.col("feature_name"))
    query_stats = scratch.materialize(
        vectorizer.join_features(tokens, "feature_name", "feature_index")
        .groupBy("day", "id")
        .agg(
            F.count("feature_index").alias("n_known"),
            F.collect_list(unknown_token).alias("unknown"),
        )
        .select("day", "n_known", F.size("unknown").alias("n_unknown"), "unknown")
    )
    daily_totals = query_stats.groupBy("day").agg(
        F.count("*").alias("n_queries"),
        F.count_if(F.col("n_known") == 0).alias("n_unknown_queries"),
        (F.sum("n_known") + F.sum("n_unknown")).alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
    )
    unknown_counts = (
        query_stats.select("day", F.explode("unknown").alias("unknown"))
        .groupBy("day", "unknown")
        .count()
    )
    top_unknown = (
        get_top_per_group(unknown_counts, n, ["day"], [F.desc("count"), "unknown"])
        .groupBy(F.col("day").alias("listed_day"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "unknown")))["unknown"].alias(
                "listed"
            )
        )
    )
    return daily_totals.join(
        top_unknown, F.col("day").eqNullSafe(F.col("listed_day")), "left"
    ).select(
        "day",
        "n_queries",
        "n_unknown_queries",
        "n_tokens",
        percent("n_known", "n_tokens").alias("known_pct"),
        F.coalesce("listed", F.array().cast("array<string>")).alias("top_unknown"),
    )

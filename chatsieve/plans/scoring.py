"""Score incoming queries and historical messages with the deployed cluster model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.jobs.cluster import save_profile
from chatsieve.operators import scoring, triage
from chatsieve.operators.scoring import PREDICTION_COLUMNS, ClusterModel
from chatsieve.plans import inputs
from chatsieve.sources import scratch
from chatsieve.sources.tables import Tables


def _assign_clusters(tables: Tables) -> DataFrame:
    return inputs.load_deployed_model(tables).assign(inputs.load_kept_documents(tables))


def _build_cluster_profile(tables: Tables, model: ClusterModel) -> DataFrame:
    assignments = model.assign(inputs.load_kept_documents(tables))
    members = scratch.checkpoint(assignments.select("id", "cleaned", "cluster_id"))
    keywords = scoring.build_keyword_table(
        tables.spark, model.centres, model.vectorizer, skip_zeros=True
    )
    return scoring.profile_clusters(members, members.select("id", "cleaned"), keywords)


def cluster_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cluster and confidence for each incoming query."""
    tables = Tables(spark, data_dir)
    predictions = inputs.load_deployed_model(tables).predict(
        inputs.load_distinct_queries(tables)
    )
    return predictions.select("id", *PREDICTION_COLUMNS)


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each kept message to its nearest centroid, with squared distance and cosine similarity."""
    return _assign_clusters(Tables(spark, data_dir)).select(
        "id", "cluster_id", "sq_distance", "cosine"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, share, keywords and examples on the current kept messages and save as CSV."""
    tables = Tables(spark, data_dir)
    profile = _build_cluster_profile(tables, inputs.load_deployed_model(tables))
    return save_profile(profile, scratch.new_folder(spark, "clusters"))


def cluster_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each incoming query's prediction and cluster profile as a human-readable card."""
    tables = Tables(spark, data_dir)
    model = inputs.load_deployed_model(tables)
    cards = scoring.with_card(
        model.predict(inputs.load_distinct_queries(tables)),
        _build_cluster_profile(tables, model),
    )
    return cards.select("id", "cluster_id", "card")


def cluster_review_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least representative texts per cluster, for labeling and outlier review."""
    return scoring.select_review_examples(_assign_clusters(Tables(spark, data_dir)))


def cluster_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate incoming queries by predicted cluster and rule-based query type."""
    tables = Tables(spark, data_dir)
    classified = triage.with_type(
        tables.read_spread("incoming_queries"), tables.rules("query_type")
    )
    return scoring.compute_type_crosstab(
        inputs.load_deployed_model(tables).predict(classified)
    )


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster shares and confidence between the log and the feed to help decide when to retrain."""
    tables = Tables(spark, data_dir)
    history = tables.read_spread("query_log")
    feed = tables.read_spread("incoming_queries")
    return scoring.compute_cluster_drift(
        history, feed, inputs.load_deployed_model(tables)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily vocabulary coverage and most frequent out-of-vocabulary words."""
    tables = Tables(spark, data_dir)
    return scoring.compute_vocabulary_coverage(
        tables.read("incoming_queries"), inputs.load_deployed_vectorizer(tables)
    )

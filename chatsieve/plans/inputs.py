"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatsieve.functions.text import is_long_enough
from chatsieve.jobs import cluster
from chatsieve.jobs.answer import Playbook
from chatsieve.jobs.vectorize import SavedVectors, vectorize
from chatsieve.operators import relevance
from chatsieve.operators.messages import deduplicate_texts
from chatsieve.operators.scoring import ClusterModel
from chatsieve.operators.vectorizer import Corpus, FeatureMatrix, Vectorizer
from chatsieve.sources import scratch
from chatsieve.sources.tables import Tables


def load_log_texts(tables: Tables) -> DataFrame:
    """Load the log's distinct texts, each with its minimum id and occurrence count (``copies``)."""
    return deduplicate_texts(tables.read("query_log").select("id", "text"))


def load_distinct_queries(tables: Tables) -> DataFrame:
    """Load the id and text of each incoming query, dropping duplicate deliveries."""
    return tables.read("incoming_queries").select("id", "text").distinct()


def load_kept_messages(tables: Tables) -> DataFrame:
    """Load the first relevant log message for each cleaned text."""
    return relevance.filter_and_deduplicate(
        tables.read_spread("query_log"), tables.rules("relevance")
    )


def load_kept_documents(tables: Tables) -> DataFrame:
    """Load the id and cleaned text of relevant, deduplicated messages that meet the minimum length."""
    relevant_texts = relevance.kept_texts(
        tables.read_spread("query_log"), tables.rules("relevance")
    )
    return relevant_texts.filter(is_long_enough("cleaned"))


def load_kept_corpus(tables: Tables) -> Corpus:
    """Build a corpus of relevant, deduplicated documents. Each counts once, regardless of ``copies``."""
    return Corpus.of(load_kept_documents(tables))


def build_tfidf_matrix(tables: Tables) -> FeatureMatrix:
    """Build the TF-IDF matrix of the relevant, deduplicated texts without saving it."""
    corpus = load_kept_corpus(tables)
    return corpus.matrix(corpus.fit())


def build_saved_vectors(
    tables: Tables, method: str = "tfidf", **options
) -> SavedVectors:
    """Run the vectorization job on the relevant, deduplicated texts, writing to a new scratch directory."""
    output_dir = scratch.new_folder(tables.spark, "vectors")
    return vectorize(load_kept_messages(tables), output_dir, method, **options)


def load_playbook(tables: Tables) -> Playbook:
    return Playbook(
        tables.rules("query_type"),
        tables.read("query_types"),
        tables.read("answer_templates"),
    )


def load_deployed_vectorizer(tables: Tables) -> Vectorizer:
    return Vectorizer.from_dictionary(tables.read("model_features"))


def load_deployed_model(tables: Tables) -> ClusterModel:
    """Load the production vectorizer and cluster centroids."""
    return cluster.load(tables.spark, tables.folder).model


def union_with_source(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Union historical documents and feed rows, tagging each with a leading ``source`` column."""
    return documents.selectExpr("'document' AS source", "*").unionByName(
        feed.selectExpr("'feed' AS source", "*")
    )

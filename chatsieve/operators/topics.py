"""Key term extraction and topic clustering for a raw log, with texts weighted by occurrence count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.operators import kmeans
from chatsieve.operators.centres import ClusterCentres
from chatsieve.operators.messages import copies, with_cleaned
from chatsieve.operators.ranking import get_top_rows, get_top_scores
from chatsieve.operators.scoring import ClusterModel
from chatsieve.operators.vectorizer import Corpus, VocabularyLimits, entries

TOP_KEY_TERMS = 30
KEY_TERM_LIMITS = VocabularyLimits(max_features=100)
TOPIC_LIMITS = VocabularyLimits(max_features=50, max_document_share=1.0)

# Corpora at or below these sizes are too small to yield meaningful key terms or topics.
KEY_TERM_CORPUS_THRESHOLD = 100
TOPIC_CORPUS_THRESHOLD = 50

_KEY_TERM_SCHEMA = "rank int, term string, mean_weight double"
_TOPIC_SCHEMA = "topic int, topic_size bigint, topic_pct double, keywords array<string>"


def build_weighted_corpus(messages: DataFrame) -> Corpus:
    """Build a corpus of distinct cleaned texts, with their occurrence counts in ``copies``."""
    text_counts = (
        with_cleaned(messages)
        .groupBy("cleaned")
        .agg(F.sum(copies(messages)).alias("copies"))
    )
    return Corpus.of(text_counts)


def key_terms(corpus: Corpus, n: int = TOP_KEY_TERMS) -> DataFrame:
    """Return the ``n`` terms with the highest mean TF-IDF weight across all texts."""
    if corpus.size <= KEY_TERM_CORPUS_THRESHOLD:
        return create_local_dataframe(
            corpus.documents.sparkSession, [], _KEY_TERM_SCHEMA
        )
    vectorizer = corpus.fit(limits=KEY_TERM_LIMITS)
    mean_weights = (
        entries(corpus.matrix(vectorizer).rows, "copies")
        .groupBy("feature_index")
        .agg(
            (F.sum(F.col("weight") * F.col("copies")) / corpus.size).alias(
                "mean_weight"
            )
        )
    )
    # Features are indexed in code point order, so breaking ties by index or by name is equivalent.
    ranked = get_top_scores(
        mean_weights, n, "mean_weight", "feature_index", relative=True
    )
    return vectorizer.with_names(ranked).selectExpr(
        "rank", "feature_name AS term", "mean_weight"
    )


def choose_topic_count(n_texts: int) -> int:
    """Return the topic count: one per 200 texts, clamped between 3 and 10."""
    return min(10, max(3, n_texts // 200))


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model and its ``summary``, which has one row per topic (at most ten)."""

    model: ClusterModel
    summary: DataFrame


def fit_topics(corpus: Corpus) -> TopicModel | None:
    """Fit k-means using the 50 most frequent terms as features. Return None if the corpus is too small."""
    if corpus.size <= TOPIC_CORPUS_THRESHOLD:
        return None
    vectorizer = corpus.fit(limits=TOPIC_LIMITS)
    clustering = kmeans.fit(
        corpus.matrix(vectorizer).rows,
        vectorizer.width,
        choose_topic_count(corpus.size),
    )
    keywords = ClusterCentres.numbered(clustering.means).keywords(vectorizer)
    summary_rows = [
        (topic, int(size), 100 * size / corpus.size, topic_keywords)
        for topic, (size, topic_keywords) in enumerate(
            zip(clustering.sizes, keywords), 1
        )
    ]
    return TopicModel(
        ClusterModel(vectorizer, ClusterCentres.numbered(clustering.centres)),
        create_local_dataframe(
            corpus.documents.sparkSession, summary_rows, _TOPIC_SCHEMA
        ),
    )


def topics_by_size(corpus: Corpus) -> DataFrame:
    """Return each topic's size, percentage and keywords, ranked by descending size."""
    topics = fit_topics(corpus)
    summary = (
        topics.summary
        if topics
        else create_local_dataframe(corpus.documents.sparkSession, [], _TOPIC_SCHEMA)
    )
    ranked = get_top_rows(
        summary, choose_topic_count(corpus.size), [F.desc("topic_size"), "topic"]
    )
    return ranked.select("rank", *summary.columns)


def label_topics(corpus: Corpus) -> DataFrame:
    """Label each distinct text with its topic and that topic's size, percentage and keywords."""
    topics = fit_topics(corpus)
    if topics is None:
        schema = f"cleaned string, copies bigint, {_TOPIC_SCHEMA}"
        return create_local_dataframe(corpus.documents.sparkSession, [], schema)
    return (
        topics.model.assign(corpus.documents)
        .withColumn("topic", (F.col("cluster_id") + 1).cast("int"))
        .join(F.broadcast(topics.summary), "topic", "left")
        .select("cleaned", "copies", *topics.summary.columns)
    )

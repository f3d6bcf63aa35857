"""Vectorization plans for kept texts, incoming queries and long documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import run_concurrently
from chatsieve.jobs import models, vectorize
from chatsieve.jobs.vectorize import SavedVectors
from chatsieve.operators import relevance, vectorizer
from chatsieve.operators.messages import filter_new_messages
from chatsieve.operators.vectorizer import Corpus, VocabularyLimits, Vectorizer, entries
from chatsieve.plans import inputs
from chatsieve.sources import exports, files, scratch
from chatsieve.sources.tables import Tables

TRIAL_ROWS = 5000
SMALL_VOCABULARY_LIMITS = VocabularyLimits(max_features=1000)


def _explode_named_weights(vectors_df: DataFrame, model: Vectorizer) -> DataFrame:
    return model.with_names(entries(vectors_df, "id")).select(
        "id", "feature_index", "feature_name", "weight"
    )


def _load_saved_weights(saved: SavedVectors) -> DataFrame:
    matrix, model = run_concurrently(
        saved.spark, lambda: saved.matrix, lambda: saved.vectorizer
    )
    return _explode_named_weights(matrix.rows, model)


def _load_saved_counts(saved: SavedVectors) -> DataFrame:
    return (
        _load_saved_weights(saved)
        .withColumn("occurrences", F.col("weight").cast("bigint"))
        .drop("weight")
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequencies and feature eligibility of each unigram and bigram in the kept texts."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    return vectorizer.with_term_status(
        vectorizer.term_counts(corpus.documents), corpus.size
    )


def feature_dictionary(
    spark: SparkSession, data_dir: str, limits: VocabularyLimits = VocabularyLimits()
) -> DataFrame:
    """Fit and save the vectorizer, and return its features with their index and IDF."""
    model = inputs.load_kept_corpus(Tables(spark, data_dir)).fit(limits=limits)
    models.save_vectorizer(spark, model, scratch.new_folder(spark, "vectorizer"))
    return model.dictionary


def refresh_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with the incoming queries merged in, and report which features are added, dropped or reindexed."""
    tables = Tables(spark, data_dir)
    batch_df = filter_new_messages(
        tables.read("incoming_queries").select("id", "text"), tables.read("query_log")
    )
    baseline_corpus = inputs.load_kept_corpus(tables)
    texts_df = relevance.kept_texts(batch_df, tables.rules("relevance"))
    inserted_corpus = Corpus.of(
        texts_df.join(baseline_corpus.documents, "cleaned", "anti")
    )
    baseline_model, updated_model = vectorizer.fit_baseline_and_updated(
        baseline_corpus, inserted_corpus
    )
    models.save_vectorizer(
        spark, updated_model, scratch.new_folder(spark, "vectorizer")
    )
    return vectorizer.diff_dictionaries(
        baseline_model.dictionary, updated_model.dictionary
    )


def vectorize_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the TF-IDF job on the kept texts and return the saved weights."""
    return _load_saved_weights(inputs.build_saved_vectors(Tables(spark, data_dir)))


def vectorize_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bag-of-words job on the kept texts and return the saved counts."""
    return _load_saved_counts(
        inputs.build_saved_vectors(Tables(spark, data_dir), "count")
    )


def vectorize_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the signed feature hashing job on the kept texts and return the saved weights per bucket."""
    saved = inputs.build_saved_vectors(Tables(spark, data_dir), "hash")
    return entries(saved.matrix.rows, "id").selectExpr(
        "id", "int(feature_index) AS bucket", "weight"
    )


def vectorize_first_rows(
    spark: SparkSession, data_dir: str, sample_size: int = TRIAL_ROWS
) -> DataFrame:
    """Run the bag-of-words job on the first ``sample_size`` kept rows, to test settings cheaply."""
    return _load_saved_counts(
        inputs.build_saved_vectors(
            Tables(spark, data_dir), "count", sample_size=sample_size
        )
    )


def vectorize_documents(
    spark: SparkSession,
    data_dir: str,
    table: str = "documents",
    text_column: str = "text",
) -> DataFrame:
    """Run the TF-IDF job on long raw documents and return the saved weights, keyed by ``doc_id``."""
    path = Tables(spark, data_dir).path(table)
    files.require_path(spark, path, f"Table '{table}'")
    documents_df = spark.read.parquet(path).withColumnRenamed("doc_id", "id")
    saved = vectorize.vectorize(
        documents_df, scratch.new_folder(spark, "vectors"), text_column=text_column
    )
    return _load_saved_weights(saved).withColumnRenamed("id", "doc_id")


def vector_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the metadata table that maps each vector index to its message."""
    messages_df = inputs.load_kept_messages(Tables(spark, data_dir))
    folder = scratch.new_folder(spark, "vectors")
    saved, _ = vectorize.save_metadata(messages_df, "cleaned", folder, "tfidf")
    return saved.documents.select(
        "id",
        "text",
        "datetime",
        "cleaned",
        "removal_reason",
        "vector_index",
        "vector_file",
    )


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the saved outputs of the TF-IDF job into one human-readable row per document."""
    saved = inputs.build_saved_vectors(Tables(spark, data_dir))
    matrix, texts_df, model = run_concurrently(
        spark, lambda: saved.matrix, saved.texts, lambda: saved.vectorizer
    )
    joined_df = matrix.rows.join(texts_df.drop("id"), "vector_index")
    vectors_df = joined_df.select(
        "vector_index", "id", "cleaned", F.lit(saved.width).alias("width"), "vector"
    )
    return model.spelled_out(vectors_df, "vector_index").drop("vector_index")


def vectorize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the TF-IDF job on the raw texts of the CSV exports and return one human-readable row per document."""
    records = exports.split_files(Tables(spark, data_dir).read("log_exports"))
    saved = vectorize.vectorize_records(records, scratch.new_folder(spark, "vectors"))
    columns = [*exports.POSITION_COLUMNS, "id", "text", "vector_index"]
    joined_df = saved.metadata.select(columns).join(
        saved.matrix.rows.drop("id"), "vector_index"
    )
    return saved.vectorizer.spelled_out(
        joined_df.select(*columns, "vector"), "vector_index"
    )


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense TF-IDF vectors of up to 1000 features, for tools that cannot read sparse vectors."""
    saved = inputs.build_saved_vectors(
        Tables(spark, data_dir), limits=SMALL_VOCABULARY_LIMITS, dense=True
    )
    return saved.dense.select("id", "vector")


def vector_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept text with its weights for the first 100 of 1000 features, one column per feature."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    return vectorize.preview(corpus.matrix(corpus.fit(limits=SMALL_VOCABULARY_LIMITS)))


def transform_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the incoming queries with the deployed vectorizer and return their weights."""
    tables = Tables(spark, data_dir)
    model = inputs.load_deployed_vectorizer(tables)
    return _explode_named_weights(
        model.transform(inputs.load_distinct_queries(tables)), model
    )

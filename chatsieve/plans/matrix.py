"""Statistics, sampling and dimensionality reduction for the TF-IDF matrix of the kept messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import create_local_dataframe
from chatsieve.jobs import matrix_report
from chatsieve.jobs.vectorize import reduce_vectors, vectorize
from chatsieve.operators import decomposition, matrix, sketches
from chatsieve.operators.vectorizer import Vectorizer
from chatsieve.plans import inputs
from chatsieve.sources import scratch
from chatsieve.sources.tables import Tables


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vectors, their report and chart data, and return one row of summary statistics."""
    vector_folder = scratch.new_folder(spark, "vectors")
    vectorize(inputs.load_kept_messages(Tables(spark, data_dir)), vector_folder)
    return matrix_report.write_matrix_report(
        spark, vector_folder, scratch.new_folder(spark, "reports")
    )


def top_features(
    spark: SparkSession, data_dir: str, n: int = matrix.TOP_FEATURES
) -> DataFrame:
    """Return the top n features by total weight."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    vectorizer = corpus.fit()
    feature_totals = scratch.checkpoint(
        matrix.compute_feature_totals(corpus.matrix(vectorizer))
    )
    return vectorizer.with_names(matrix.get_top_features(feature_totals, n)).select(
        "rank", "feature_index", "feature_name", "weight_sum", "log10_sum"
    )


def sparsity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of features per document and documents per feature."""
    vectors = inputs.build_tfidf_matrix(Tables(spark, data_dir))
    return matrix.compute_histograms(
        matrix.compute_sparsity_distributions(
            vectors, matrix.compute_feature_totals(vectors)
        )
    )


def features_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the number of features per document."""
    return matrix.compute_boxplot_stats(
        matrix.count_features_per_document(
            inputs.build_tfidf_matrix(Tables(spark, data_dir))
        )
    )


def sample_documents(
    spark: SparkSession, data_dir: str, size: int = matrix.SAMPLE_DOCUMENTS
) -> DataFrame:
    """Return an exact-size uniform random sample of documents with their feature counts."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    sampled = matrix.sample_vectors(corpus, corpus.fit(), size)
    return sampled.select("id", "cleaned", F.size("vector.indices").alias("n_features"))


def matrix_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random submatrix of 100 documents by 100 features for a heat map."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    vectorizer = corpus.fit()
    return matrix.sample_block(
        matrix.sample_vectors(corpus, vectorizer, matrix.HEATMAP_SIZE), vectorizer.width
    )


def compare_vectorizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the TF-IDF, count and hashing matrices of the same corpus."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    tfidf = corpus.fit()
    count_vectorizer = Vectorizer("count", tfidf.width, tfidf.dictionary, tfidf.lookup)
    return matrix.compare(corpus, [tfidf, count_vectorizer, corpus.fit("hash")])


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all non-zero weights."""
    return sketches.estimate_weight_quartiles(
        inputs.build_tfidf_matrix(Tables(spark, data_dir))
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute individual and cumulative explained variance for the first 50 principal components."""
    vectors = inputs.build_tfidf_matrix(Tables(spark, data_dir)).checkpoint()
    return decomposition.fit_pca(vectors).variance_table(spark)


def pca_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each document onto the first three principal components."""
    vectors = inputs.build_tfidf_matrix(Tables(spark, data_dir)).checkpoint("id")
    return decomposition.fit_pca(vectors, decomposition.PCA_AXES).points(vectors.rows)


def svd_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude, direction and top terms of each of the 100 SVD components."""
    corpus = inputs.load_kept_corpus(Tables(spark, data_dir))
    vectorizer = corpus.fit()
    reducer = decomposition.fit_svd(corpus.matrix(vectorizer).checkpoint())
    return decomposition.describe_reducer(spark, reducer, vectorizer)


def vectorize_reduce_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the TF-IDF job with SVD reduction to 100 components and return the saved reduced vectors."""
    reduced = reduce_vectors(inputs.build_saved_vectors(Tables(spark, data_dir)))
    if reduced is None:
        return create_local_dataframe(spark, [], "id bigint, reduced array<double>")
    return reduced.select("id", "reduced")


def svd_project_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project documents and incoming queries into one SVD space using the saved vectorizer and reducer."""
    tables = Tables(spark, data_dir)
    saved_vectors = inputs.build_saved_vectors(tables)
    reduced_documents = reduce_vectors(saved_vectors)
    if reduced_documents is None:
        return create_local_dataframe(
            spark, [], "source string, id bigint, reduced array<double>"
        )
    query_vectors = saved_vectors.vectorizer.transform(
        inputs.load_distinct_queries(tables)
    )
    reduced_queries = saved_vectors.reducer().transform(
        decomposition.colocate_equal_vectors(query_vectors)
    )
    return inputs.union_with_source(
        reduced_documents.select("id", "reduced"),
        reduced_queries.select("id", "reduced"),
    )

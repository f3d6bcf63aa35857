"""Matrix report: a text summary of statistics for saved vectors, plus chart data.

Writes ``vectors_<method>.txt`` and one Parquet table per chart in ``vectors_<method>/``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chatsieve.frames import run_concurrently
from chatsieve.jobs.reports import number, write_report
from chatsieve.jobs.vectorize import SavedVectors
from chatsieve.operators import decomposition, matrix
from chatsieve.operators.ranking import sample_rows
from chatsieve.sources import files, scratch
from chatsieve.sources.outputs import manifest, save_table

log = logging.getLogger(__name__)

TABLES = (
    "statistics",
    "histograms",
    "boxplot",
    "sample_block",
    "top_features",
    "pca_variance",
    "pca_points",
)


def report_name(method: str) -> str:
    return f"vectors_{method}"


def _format_sections(stats: Row) -> dict[str, list[str]]:
    def format_stats(suffix: str, decimals: int) -> list[str]:
        names = [name for name in stats.asDict() if name.endswith(suffix)]
        return [
            f"{name.removesuffix(suffix)}: {number(stats[name], decimals)}"
            for name in names
        ]

    return {
        "Shape": [
            f"Documents: {number(stats.n_samples)}",
            f"Features: {number(stats.n_features)}",
        ],
        "Sparsity": [
            f"Non-zero weights: {number(stats.non_zero)}",
            f"Share of zeros: {number(stats.sparsity, 6)}",
        ],
        "Features per document": format_stats("_features_per_doc", 2),
        "Documents per feature": format_stats("_docs_per_feature", 2),
        "Non-zero weights": format_stats("_value", 4),
    }


def _with_feature_names(top_features: DataFrame, saved: SavedVectors) -> DataFrame:
    try:
        if saved.vectorizer.dictionary is not None:
            return saved.vectorizer.with_names(top_features)
    except FileNotFoundError as error:
        log.warning("Top features go without names: %s", error)
    return top_features.withColumn("feature_name", F.lit(None).cast("string"))


def write_matrix_report(
    spark: SparkSession,
    vector_folder: str,
    output_folder: str,
    method: str = "tfidf",
    n_top_features: int = matrix.TOP_FEATURES,
    pca_sample: int | None = None,
) -> DataFrame:
    """Write the report for one method's saved vectors and return their statistics. Only the vectors are required.

    ``pca_sample`` limits the scatter chart to that many random documents. PCA is still fitted on all documents.
    """
    saved = SavedVectors.open(spark, vector_folder, method)
    vectors = saved.matrix
    base_path = files.join(output_folder, report_name(method))
    totals = scratch.checkpoint(matrix.compute_feature_totals(vectors))

    def save(name: str, df: DataFrame) -> DataFrame:
        return save_table(df, files.join(base_path, name))

    def sample_vectors(size: int) -> DataFrame:
        return sample_rows(
            vectors.rows, size, "vector_index", vectors.n_rows, matrix.SEED
        )

    def save_sparsity_tables() -> DataFrame:
        distributions = scratch.checkpoint(
            matrix.compute_sparsity_distributions(vectors, totals)
        )
        per_document = distributions.filter(F.col("measure") == matrix.PER_DOCUMENT)
        return run_concurrently(
            spark,
            lambda: save(
                "statistics",
                matrix.statistics(vectors, totals, distributions).coalesce(1),
            ),
            lambda: save("histograms", matrix.compute_histograms(distributions)),
            lambda: save("boxplot", matrix.compute_boxplot_stats(per_document)),
        )[0]

    def save_pca_tables() -> None:
        pca = decomposition.fit_pca(vectors, totals=totals)
        save("pca_variance", pca.variance_table(spark).coalesce(1))
        save(
            "pca_points",
            pca.points(
                vectors.rows if pca_sample is None else sample_vectors(pca_sample)
            ),
        )

    with manifest(spark, f"{base_path}.json") as manifest_data:
        statistics, *_ = run_concurrently(
            spark,
            save_sparsity_tables,
            save_pca_tables,
            lambda: save(
                "sample_block",
                matrix.sample_block(sample_vectors(matrix.HEATMAP_SIZE), vectors.width),
            ),
            lambda: save(
                "top_features",
                _with_feature_names(
                    matrix.get_top_features(totals, n_top_features), saved
                ),
            ),
        )
        stats = statistics.first()
        write_report(
            spark, f"{base_path}.txt", f"The {method} matrix", _format_sections(stats)
        )
        manifest_data["non_zero"] = stats.non_zero
    return statistics

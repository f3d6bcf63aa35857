"""Summary statistics and chart data for a document-by-feature matrix."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.frames import run_concurrently, create_local_dataframe
from chatsieve.functions.scalars import constant_array, lookup
from chatsieve.operators import quantiles
from chatsieve.operators.ranking import sample_rows, get_top_scores
from chatsieve.operators.vectorizer import Corpus, FeatureMatrix, Vectorizer, entries

SEED = 42
TOP_FEATURES = 50
HISTOGRAM_BINS = 50
SAMPLE_DOCUMENTS = 5000
HEATMAP_SIZE = 100

PER_DOCUMENT = "features_per_doc"
PER_FEATURE = "docs_per_feature"

_STATISTICS_SCHEMA = """
    n_samples bigint, n_features bigint, non_zero bigint, sparsity double,
    mean_features_per_doc double, median_features_per_doc double,
    min_features_per_doc bigint, max_features_per_doc bigint,
    mean_docs_per_feature double, median_docs_per_feature double,
    min_docs_per_feature bigint, max_docs_per_feature bigint,
    mean_value double, median_value double, min_value double, max_value double, std_value double
"""


def _compute_distribution(df: DataFrame, measure: str, value: Column) -> DataFrame:
    return df.groupBy(
        F.lit(measure).alias("measure"), value.cast("bigint").alias("value")
    ).agg(F.count("*").alias("frequency"))


def count_features_per_document(matrix: FeatureMatrix) -> DataFrame:
    """Return the frequency distribution of features per document, in at most ``width + 1`` rows."""
    return _compute_distribution(matrix.rows, PER_DOCUMENT, F.size("vector.indices"))


def compute_feature_totals(matrix: FeatureMatrix) -> DataFrame:
    """Compute the count, sum, sum of squares, variance and range of weights per feature, even if unused.

    All per-feature statistics and all moments of the weights are derived from this one aggregate.
    """
    all_features = matrix.rows.sparkSession.range(matrix.width, numPartitions=1).select(
        "id", F.lit(None)
    )
    return (
        entries(matrix.rows)
        .union(all_features)
        .groupBy("feature_index")
        .agg(
            F.count("weight").alias("n_documents"),
            F.zeroifnull(F.sum("weight")).alias("weight_sum"),
            F.zeroifnull(F.sum(F.pow("weight", 2))).alias("square_sum"),
            F.var_pop("weight").alias("variance"),
            F.min("weight").alias("low"),
            F.max("weight").alias("high"),
        )
    )


def compute_sparsity_distributions(
    matrix: FeatureMatrix, totals: DataFrame
) -> DataFrame:
    """Return features per document and documents per feature, as rows of (measure, value, frequency)."""
    return count_features_per_document(matrix).unionByName(
        _compute_distribution(totals, PER_FEATURE, F.col("n_documents"))
    )


def _summarise_distribution(distribution: DataFrame) -> tuple:
    return distribution.agg(
        F.sum(F.col("value") * F.col("frequency")) / F.sum("frequency"),
        F.percentile("value", 0.5, F.col("frequency")),
        F.min("value"),
        F.max("value"),
    ).first()


def _summarise_weights(matrix: FeatureMatrix, totals: DataFrame) -> tuple:
    n = F.col("n_documents")
    used_features = totals.filter("n_documents > 0")
    count, mean, low, high = used_features.agg(
        F.zeroifnull(F.sum(n)),
        F.sum("weight_sum") / F.sum(n),
        F.min("low"),
        F.max("high"),
    ).first()
    scatter = F.sum(
        n * (F.col("variance") + F.pow(F.col("weight_sum") / n - F.lit(mean), 2))
    )
    stddev = used_features.agg(F.sqrt(scatter / F.sum(n))).first()[0]
    weights = matrix.rows.select(F.explode("vector.values").alias("weight"))
    return (
        count,
        mean,
        quantiles.median(weights, "weight", count, low, high),
        low,
        high,
        stddev,
    )


def statistics(
    matrix: FeatureMatrix, totals: DataFrame, distributions: DataFrame
) -> DataFrame:
    """Return one row summarising the matrix's shape, sparsity, non-zero counts and weights.

    Takes the results of ``compute_feature_totals`` and ``compute_sparsity_distributions``.
    """
    spark = matrix.rows.sparkSession
    per_document, per_feature, (non_zero, *weight_stats) = run_concurrently(
        spark,
        lambda: _summarise_distribution(
            distributions.filter(F.col("measure") == PER_DOCUMENT)
        ),
        lambda: _summarise_distribution(
            distributions.filter(F.col("measure") == PER_FEATURE)
        ),
        lambda: _summarise_weights(matrix, totals),
    )
    n_cells = matrix.n_rows * matrix.width
    shape = (
        matrix.n_rows,
        matrix.width,
        non_zero,
        1 - non_zero / n_cells if n_cells else None,
    )
    return create_local_dataframe(
        spark,
        [(*shape, *per_document, *per_feature, *weight_stats)],
        _STATISTICS_SCHEMA,
    )


def compute_histograms(
    distributions: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram per measure, including empty bins. A constant measure gets a range of 1."""
    measure_window = Window.partitionBy("measure")
    with_bounds = distributions.withColumns(
        {
            "low": F.min("value").over(measure_window),
            "high": F.max("value").over(measure_window),
        }
    )
    is_constant = F.col("low") == F.col("high")
    bin_index = F.when(is_constant, bins // 2).otherwise(
        F.expr(f"least({bins} * (value - low) div (high - low), {bins - 1})")
    )
    origin = F.when(is_constant, F.col("low") - 0.5).otherwise(F.col("low"))
    span = F.greatest(F.col("high") - F.col("low"), F.lit(1))
    return (
        with_bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(
            "measure",
            "bin",
            (origin + F.col("bin") * span / bins).alias("bin_start"),
            (origin + (F.col("bin") + 1) * span / bins).alias("bin_end"),
        )
        .agg(
            F.sum(
                F.when(bin_index == F.col("bin"), F.col("frequency")).otherwise(0)
            ).alias("frequency")
        )
    )


def compute_boxplot_stats(distribution: DataFrame) -> DataFrame:
    """Compute the quartiles, 1.5 IQR whiskers and outlier count of one distribution."""
    value = F.col("value")
    quartiles = {
        name: F.percentile(value, q, F.col("frequency")).over(
            Window.partitionBy("measure")
        )
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    }
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return distribution.withColumns(quartiles).agg(
        F.zeroifnull(F.sum("frequency")).alias("n_docs"),
        F.min(value).alias("min_value"),
        *(F.max(name).alias(name) for name in quartiles),
        F.max(value).alias("max_value"),
        F.least(F.min(F.when(is_inlier, value)), F.max("q1")).alias("whisker_low"),
        F.greatest(F.max(F.when(is_inlier, value)), F.max("q3")).alias("whisker_high"),
        F.zeroifnull(F.sum(F.when(~is_inlier, F.col("frequency")))).alias("n_outliers"),
    )


def get_top_features(totals: DataFrame, n: int = TOP_FEATURES) -> DataFrame:
    """Return the top used features by total weight, with values for linear and logarithmic axes."""
    sums = totals.filter("n_documents > 0").select("feature_index", "weight_sum")
    ranked_df = get_top_scores(sums, n, "weight_sum", "feature_index", relative=True)
    return ranked_df.select(
        "rank", "feature_index", "weight_sum", F.log10("weight_sum").alias("log10_sum")
    )


def sample_block(
    sample_df: DataFrame, width: int, n_features: int = HEATMAP_SIZE, seed: int = SEED
) -> DataFrame:
    """Return heat map weights, including zeros, for sampled documents and a random subset of features."""
    features = random.Random(seed).sample(range(width), min(n_features, width))
    weights = F.map_from_arrays("vector.indices", "vector.values")
    return sample_df.select(
        "*",
        F.posexplode(constant_array(features, "bigint")).alias(
            "col_no", "feature_index"
        ),
    ).select(
        (F.col("draw") - 1).cast("int").alias("row_no"),
        "col_no",
        "id",
        "feature_index",
        F.coalesce(F.try_element_at(weights, "feature_index"), F.lit(0.0)).alias(
            "weight"
        ),
    )


def sample_vectors(
    corpus: Corpus,
    vectorizer: Vectorizer,
    size: int = SAMPLE_DOCUMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform sample of documents with their vectors. Only the sample is vectorised."""
    return vectorizer.transform(
        sample_rows(corpus.documents, size, "id", corpus.size, seed)
    )


def compare(corpus: Corpus, vectorizers: Sequence[Vectorizer]) -> DataFrame:
    """Return one row of feature matrix statistics per vectoriser, in a single pass over the corpus."""
    widths = {vectorizer.method: vectorizer.width for vectorizer in vectorizers}
    df = corpus.documents.select("cleaned")
    for vectorizer in vectorizers:
        df = vectorizer.transform(df, vectorizer.method)
    entries_df = df.unpivot([], list(widths), "method", "vector").select(
        "method",
        (F.size("vector.indices") == 0).alias("is_empty"),
        F.inline_outer(F.arrays_zip("vector.indices", "vector.values")).alias(
            "feature", "value"
        ),
    )
    # A placeholder row keeps each method in the result even if the corpus is empty.
    methods_df = create_local_dataframe(
        df.sparkSession, [(method,) for method in widths], "method string"
    )
    width = lookup("method", widths).cast("bigint")
    non_zero = F.count("value")
    return (
        entries_df.unionByName(methods_df, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            F.lit(corpus.size).cast("bigint").alias("n_samples"),
            width.alias("n_features"),
            non_zero.alias("non_zero"),
            (1 - F.try_divide(non_zero, width * corpus.size)).alias("sparsity"),
            F.count_if("is_empty").alias("empty_docs"),
            (width - F.count_distinct("feature")).alias("unused_features"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.stddev_pop("value").alias("std_value"),
        )
    )

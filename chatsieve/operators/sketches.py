"""Single-pass estimates using fixed-size sketches, for logs too large to profile exactly.

Sketches are merged in two stages: scan partitions map to ``NUM_SHARDS`` shards, which are aggregated
in parallel, so the final task merges one sketch per shard regardless of the number of input splits.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions import text
from chatsieve.functions.rules import RuleSet
from chatsieve.functions.scalars import constant_array
from chatsieve.operators import relevance
from chatsieve.operators.exploration import explode_ngrams
from chatsieve.operators.messages import with_phrase
from chatsieve.operators.vectorizer import FeatureMatrix

QUARTILES = (25, 50, 75)
NUM_SHARDS = 512

# Minimum estimated share, among n-grams of the same length, for an n-gram to be reported.
MIN_FREQUENT_SHARE = 0.0015

# Quantile rank error is at most 1 / _RANK_ACCURACY + 1 / (2 * _QUANTILES_PER_SHARD).
_RANK_ACCURACY = 10_000
_QUANTILES_PER_SHARD = 1000
# 2^15 registers give distinct counts a standard error of about 0.6 %.
_HLL_PRECISION = 15
# Frequent-item counts are overestimated by at most 0.04 % of the total.
_MAX_TRACKED_ITEMS = 10_000


def _assign_shards(frame: DataFrame) -> DataFrame:
    return frame.withColumn("lane", F.spark_partition_id() % NUM_SHARDS)


def _estimate_quartiles(values: DataFrame) -> DataFrame:
    """Return (measure, percentile, n_values, estimate) rows for each column that has non-null values.

    Each shard is summarised as evenly spaced quantiles, weighted by its value count when merged.
    """
    probabilities = constant_array(
        [(i + 0.5) / _QUANTILES_PER_SHARD for i in range(_QUANTILES_PER_SHARD)],
        "double",
    )
    summaries = (
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, _RANK_ACCURACY).alias("marks"),
        )
        for name in values.columns
    )
    measure_window = Window.partitionBy("measure")
    return (
        _assign_shards(values)
        .groupBy("lane")
        .agg(
            F.map_from_arrays(F.lit(values.columns), F.array(*summaries)).alias(
                "summaries"
            )
        )
        .select(F.explode("summaries").alias("measure", "summary"))
        .select("measure", "summary.n", F.explode("summary.marks").alias("mark"))
        .withColumns(
            {
                "total": F.sum("n").over(measure_window),
                "reached": F.sum("n").over(measure_window.orderBy("mark")),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(QUARTILES))))
        .filter(F.col("reached") / F.col("total") >= F.col("percentile") / 100)
        .groupBy(
            "measure",
            "percentile",
            F.expr(f"total div {_QUANTILES_PER_SHARD}").alias("n_values"),
        )
        .agg(F.min("mark").alias("estimate"))
    )


def estimate_length_quartiles(messages: DataFrame) -> DataFrame:
    """Estimate the quartiles of message length in characters and in words."""
    lengths = messages.select(
        text.char_count("text").alias("n_chars"),
        text.word_count("text").alias("n_words"),
    )
    return _estimate_quartiles(lengths).drop("n_values")


def estimate_weight_quartiles(matrix: FeatureMatrix) -> DataFrame:
    """Estimate the quartiles of a matrix's non-zero weights and include their exact count."""
    weights = matrix.rows.select(F.explode_outer("vector.values").alias("weight"))
    return _estimate_quartiles(weights).selectExpr(
        "percentile", "n_values AS n_weights", "estimate"
    )


def estimate_distinct_counts(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Estimate distinct counts of phrases, cleaned texts, kept texts, tokens and bigrams with HyperLogLog."""
    annotated = relevance.annotate_relevance(with_phrase(messages), rules)
    # One row per token; the first row of each message also holds the message-level values.
    zipped_values = F.arrays_zip(
        F.array("phrase").alias("phrases"),
        F.array("cleaned").alias("cleaned"),
        F.array(F.when(F.col("is_relevant"), F.col("cleaned"))).alias("kept_texts"),
        text.sliding_windows("tokens", 2).alias("window"),
    )
    token, bigram = text.window_ngrams("window.w1", "window.w2")
    values = (
        annotated.withColumn("tokens", text.tokens("cleaned"))
        .select(F.inline(zipped_values))
        .withColumns({"tokens": token, "pairs": bigram})
        .drop("window")
    )

    def build_hll_sketch(measure: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.isnotnull(measure), F.xxhash64(measure))
        return F.hll_sketch_agg(hashed, _HLL_PRECISION).alias(measure)

    return (
        _assign_shards(values)
        .groupBy("lane")
        .agg(*map(build_hll_sketch, values.columns))
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(measure)).alias(measure)
                for measure in values.columns
            )
        )
        .unpivot([], values.columns, "measure", "estimate")
    )


def estimate_frequent_ngrams(
    messages: DataFrame,
    stop_words: Collection[str],
    min_share: float = MIN_FREQUENT_SHARE,
) -> DataFrame:
    """Find frequent unigrams, bigrams and trigrams with frequent-items sketches, without shuffling n-gram rows."""
    top_k = min(round(2 / min_share), _MAX_TRACKED_ITEMS)
    return (
        _assign_shards(explode_ngrams(messages, stop_words).filter("n > 0"))
        .groupBy("n", "lane")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(ngram, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
        .groupBy("n")
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
        .withColumn("leaders", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select("n", "total", F.inline("leaders").alias("ngram", "estimate"))
        .filter(F.col("estimate") >= min_share * F.col("total"))
        .drop("total")
    )

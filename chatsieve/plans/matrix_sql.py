"""DuckDB reference SQL for the matrix queries that have exact results."""

from chatsieve.plans.inputs_sql import TFIDF_CTES, build_query

_SPARSITY_CTES = (
    *TFIDF_CTES,
    "per_doc AS (SELECT count(weight) AS v FROM docs LEFT JOIN weights USING (id) GROUP BY id)",
    "per_feature AS (SELECT count(*) AS v FROM weights GROUP BY feature_index)",
)

VECTOR_REPORT = build_query(
    *_SPARSITY_CTES,
    """SELECT n_samples, n_features, non_zero,
    1 - non_zero / nullif(n_samples * n_features, 0) AS sparsity,
    * EXCLUDE (n_samples, n_features, non_zero)
FROM (
    SELECT count(*) AS n_samples, avg(v) AS mean_features_per_doc, median(v) AS median_features_per_doc,
        min(v) AS min_features_per_doc, max(v) AS max_features_per_doc
    FROM per_doc
), (
    SELECT count(*) AS n_features, avg(v) AS mean_docs_per_feature, median(v) AS median_docs_per_feature,
        min(v) AS min_docs_per_feature, max(v) AS max_docs_per_feature
    FROM per_feature
), (
    SELECT count(*) AS non_zero, avg(weight) AS mean_value, median(weight) AS median_value,
        min(weight) AS min_value, max(weight) AS max_value, stddev_pop(weight) AS std_value
    FROM weights
)""",
)

TOP_FEATURES = build_query(
    *TFIDF_CTES,
    """SELECT row_number() OVER (ORDER BY round(sum(weight), 8) DESC, feature_index)::INT AS rank,
    feature_index, feature_name, sum(weight) AS weight_sum, log10(sum(weight)) AS log10_sum
FROM weights GROUP BY feature_index, feature_name QUALIFY rank <= 50""",
)

SPARSITY_HISTOGRAMS = build_query(
    *_SPARSITY_CTES,
    """measured AS (
    SELECT 'features_per_doc' AS measure, v FROM per_doc
    UNION ALL SELECT 'docs_per_feature', v FROM per_feature)""",
    """ranges AS (
    SELECT measure, if(min(v) = max(v), 0.5, 0)::DOUBLE AS margin,
        min(v) - margin AS lo, max(v) + margin AS hi
    FROM measured GROUP BY measure)""",
    """binned AS (
    SELECT measure, least(49, floor(50 * (v - lo) / (hi - lo)))::INT AS bin, count(*) AS frequency
    FROM measured JOIN ranges USING (measure) GROUP BY ALL)""",
    """SELECT measure, bin, lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end, coalesce(frequency, 0) AS frequency
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN binned USING (measure, bin)""",
)

FEATURES_BOXPLOT = build_query(
    *_SPARSITY_CTES,
    """quartiles AS (
    SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
    FROM per_doc)""",
    """SELECT count(*) AS n_docs, min(v) AS min_value, max(q1) AS q1, max(q2) AS median, max(q3) AS q3,
    max(v) AS max_value, least(min(v) FILTER (inside), max(q1)) AS whisker_low,
    greatest(max(v) FILTER (inside), max(q3)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM per_doc, quartiles)""",
)

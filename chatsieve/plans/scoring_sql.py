"""DuckDB reference SQL for the scoring queries."""

from chatsieve.plans.inputs_sql import (
    DOCUMENT_CTES,
    FEED_CTES,
    nearest_centre_ctes,
    build_query,
    text_forms_cte,
    query_type_cte,
)


def _prediction_ctes(name: str, queries: str) -> tuple[str, ...]:
    return (
        *nearest_centre_ctes(f"{name}_nearest", queries),
        f"""{name} AS (
    SELECT id, cleaned AS query_cleaned, if(cleaned = '', NULL, cluster_id) AS cluster_id,
        if(cleaned = '', 0, least((cosine + 1) / 2, 1)) AS confidence,
        if(cleaned = '', 'Пустой запрос', NULL) AS error
    FROM {name}_nearest)""",
    )


PREDICTION_CTES = (*FEED_CTES, *_prediction_ctes("predictions", "feed"))

_MEMBER_CTES = (*DOCUMENT_CTES, *nearest_centre_ctes("members", "docs"))

_PROFILE_CTE = """profile AS (
    SELECT cluster_id, coalesce(n, 0) AS size,
        coalesce(100 * n / (SELECT count(*) FROM members), 0) AS percentage,
        coalesce(array_to_string(names[:5], ', '), 'N/A') AS keywords,
        coalesce(array_to_string(texts[:3], ' | '), 'N/A') AS examples
    FROM (
        SELECT cluster_id,
            list(feature_name ORDER BY weight DESC, feature_index) FILTER (idf IS NOT NULL) AS names
        FROM model_centres LEFT JOIN model_features USING (feature_index) GROUP BY cluster_id)
    LEFT JOIN (
        SELECT cluster_id, count(*) AS n, list(cleaned ORDER BY id) AS texts
        FROM members GROUP BY cluster_id
    ) USING (cluster_id))"""

CLUSTER_PREDICT = build_query(*PREDICTION_CTES, "SELECT * FROM predictions")
NEAREST_CENTRE = build_query(
    *_MEMBER_CTES, "SELECT id, cluster_id, sq_distance, cosine FROM members"
)
CLUSTER_PROFILE = build_query(*_MEMBER_CTES, _PROFILE_CTE, "SELECT * FROM profile")

CLUSTER_RESULT_CARDS = build_query(
    *_MEMBER_CTES,
    _PROFILE_CTE,
    *PREDICTION_CTES,
    """SELECT id, cluster_id, coalesce('[ОШИБКА] ' || error, concat_ws(chr(10),
    repeat('=', 60), 'РЕЗУЛЬТАТ КЛАССИФИКАЦИИ', repeat('=', 60),
    'Запрос: ' || query_cleaned,
    'Кластер: ' || cluster_id,
    printf('Уверенность: %.1f%%', 100 * confidence),
    '',
    'Информация о кластере:',
    printf('  Размер: %d запросов (%.1f%%)', size, percentage),
    '  Ключевые слова: ' || keywords,
    '  Примеры: ' || examples,
    repeat('=', 60))) AS card
FROM predictions LEFT JOIN profile USING (cluster_id)""",
)

CLUSTER_REVIEW_EXAMPLES = build_query(
    *_MEMBER_CTES,
    """SELECT cluster_id, side,
    row_number() OVER (
        PARTITION BY cluster_id, side ORDER BY if(side = 'best', -1, 1) * round(cosine, 10), id
    )::INT AS rank,
    id, cleaned, cosine
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM members WHERE has_terms) QUALIFY rank <= 10""",
)

CLUSTER_TYPE_CROSSTAB = build_query(
    *PREDICTION_CTES,
    query_type_cte("typed", "feed"),
    """SELECT cluster_id, query_type, count(*) AS n_queries,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS pct_of_cluster,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY query_type) AS pct_of_type,
    avg(confidence) AS mean_confidence
FROM predictions JOIN typed USING (id) WHERE error IS NULL GROUP BY cluster_id, query_type""",
)


def _cluster_shares_cte(name: str, predictions: str) -> str:
    return f"""{name} AS (
    SELECT cluster_id, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct,
        avg(confidence) AS confidence
    FROM {predictions} WHERE error IS NULL GROUP BY cluster_id)"""


CLUSTER_DRIFT = build_query(
    *PREDICTION_CTES,
    text_forms_cte("log", "(SELECT DISTINCT * FROM query_log)"),
    *_prediction_ctes("history", "log"),
    _cluster_shares_cte("l", "history"),
    _cluster_shares_cte("f", "predictions"),
    """SELECT cluster_id, coalesce(l.n, 0) AS log_queries, coalesce(f.n, 0) AS feed_queries,
    coalesce(l.pct, 0) AS log_pct, coalesce(f.pct, 0) AS feed_pct,
    l.confidence AS log_confidence, f.confidence AS feed_confidence
FROM (SELECT DISTINCT cluster_id FROM model_centres)
LEFT JOIN l USING (cluster_id) LEFT JOIN f USING (cluster_id)""",
)

VOCABULARY_COVERAGE = build_query(
    *FEED_CTES,
    "dated AS (SELECT id, words, make_timestamp(epoch_us(datetime))::DATE AS day FROM feed)",
    """tokens AS (
    SELECT *, token IN (SELECT feature_name FROM model_features) AS known
    FROM (SELECT id, day, unnest(words) AS token FROM dated) WHERE length(token) >= 2)""",
    """unknown_tokens AS (
    SELECT day, list(token ORDER BY n DESC, token)[:5] AS listed
    FROM (SELECT day, token, count(*) AS n FROM tokens WHERE NOT known GROUP BY ALL) GROUP BY day)""",
    """SELECT t.*, coalesce(listed, []) AS top_unknown
FROM (
    SELECT d.day, count(DISTINCT id) AS n_queries,
        count(DISTINCT id) - count(DISTINCT id) FILTER (known) AS n_unknown_queries,
        count(token) AS n_tokens, 100 * count(*) FILTER (known) / nullif(count(token), 0) AS known_pct
    FROM dated d LEFT JOIN tokens USING (id) GROUP BY d.day
) t LEFT JOIN unknown_tokens u ON t.day IS NOT DISTINCT FROM u.day""",
)

"""Shared CTE builders for the DuckDB reference queries.

They implement each definition as directly as possible and share no logic with the Spark code.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

RELEVANT_REASONS_SQL = """('protected_phrase', 'long_phrase',
    'delivery_and_operator', 'delivery_related', 'operator_request')"""

DISTINCT_FEED = "(SELECT DISTINCT * FROM incoming_queries)"
UNSEEN_FEED = "(SELECT DISTINCT * FROM incoming_queries WHERE id NOT IN (SELECT id FROM query_log))"


def build_query(*parts: str) -> str:
    """Assemble a query from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def text_forms_cte(name: str, source: str) -> str:
    """Build a CTE that adds the phrase, cleaned and words columns to ``source``."""
    return rf"""{name} AS MATERIALIZED (
    SELECT *,
        regexp_replace(lower(coalesce(text, '')), '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS phrase,
        regexp_replace(phrase, '[^\pL\pN_]+', ' ', 'g') AS cleaned,
        regexp_extract_all(cleaned, '[^ ]+') AS words
    FROM {source})"""


def _word_lists_subquery(rule_set: str) -> str:
    list_exprs = ", ".join(
        f"coalesce(list(term) FILTER (kind = '{kind}'), []) AS {kind}_terms"
        for kind in ("delivery", "operator", "protected", "non_informative")
    )
    return f"(SELECT {list_exprs} FROM rule_terms WHERE rule_set = '{rule_set}')"


_KEYWORD_RULES_SQL = """
            WHEN list_has_all(non_informative_terms, words) THEN 'all_non_informative'
            WHEN d AND o THEN 'delivery_and_operator'
            WHEN d THEN 'delivery_related'
            WHEN o THEN 'operator_request'
            WHEN len(words) > 4 THEN 'long_phrase'
            ELSE 'no_relevant_content'"""

_HELPER_COLUMNS = (
    "delivery_terms, operator_terms, protected_terms, non_informative_terms, t, d, o"
)


def relevance_cte(name: str, normalized_texts: str) -> str:
    """Build a CTE that adds removal_reason and is_relevant to the normalized texts."""
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE ({_HELPER_COLUMNS}),
        CASE WHEN t = '' THEN 'empty_or_not_string'
            WHEN list_contains(protected_terms, t) THEN 'protected_phrase'
            WHEN length(t) <= 2 THEN 'too_short'
            WHEN list_contains(non_informative_terms, t) THEN 'exact_greeting'{_KEYWORD_RULES_SQL}
        END AS removal_reason,
        removal_reason IN {RELEVANT_REASONS_SQL} AS is_relevant
    FROM (
        SELECT *,
            len([k FOR k IN delivery_terms IF contains(t, k) AND NOT contains(k, ' ')]) > 0 AS d,
            len([k FOR k IN operator_terms IF contains(t, k)]) > 0 AS o
        FROM (SELECT *, trim(cleaned, ' ') AS t FROM {normalized_texts}), {_word_lists_subquery("relevance")}))"""


def query_type_cte(
    name: str,
    normalized_texts: str,
    rule_set: str = "query_type",
    column: str = "query_type",
) -> str:
    """Build a CTE that adds the online classifier's query type to the normalized texts."""
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE ({_HELPER_COLUMNS}),
        CASE WHEN phrase = '' THEN 'too_short'
            WHEN list_contains(protected_terms, phrase) THEN 'protected_phrase'
            WHEN length(cleaned) <= 2 THEN 'too_short'
            WHEN list_contains(non_informative_terms, phrase) THEN 'exact_greeting'{_KEYWORD_RULES_SQL}
        END AS {column}
    FROM (
        SELECT *,
            len([k FOR k IN delivery_terms IF contains(t, k)]) > 0 AS d,
            len([k FOR k IN operator_terms IF contains(t, k)]) > 0 AS o
        FROM (SELECT *, phrase || ' ' || cleaned AS t FROM {normalized_texts}), {_word_lists_subquery(rule_set)}))"""


def dedup_relevant_cte(name: str, annotated_rows: str, order: str = "id") -> str:
    """Build a CTE that keeps the first relevant row per cleaned text, with its occurrence count (``copies``)."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY cleaned) AS copies FROM {annotated_rows} WHERE is_relevant
    QUALIFY row_number() OVER (PARTITION BY cleaned ORDER BY {order}) = 1)"""


def term_counts(name: str, documents: str) -> str:
    """Build CTEs for term frequencies (id, term, tf). ``documents`` needs a unique id and a words column."""
    return f"""{name}_tokens AS (
    SELECT id, token, lead(token) OVER (PARTITION BY id ORDER BY place) AS following
    FROM (SELECT id, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM {documents})
    WHERE length(token) >= 2),
{name} AS MATERIALIZED (
    SELECT id, term, count(*) AS tf
    FROM (SELECT id, unnest([token, token || ' ' || following]) AS term FROM {name}_tokens)
    WHERE term IS NOT NULL GROUP BY ALL)"""


def dictionary(name: str, terms: str, documents: str, limit: int = 5000) -> str:
    """Build a CTE for the vocabulary (feature_index, feature_name, doc_count, idf)."""
    n_documents = f"(SELECT count(*) FROM {documents})"
    return f"""{name} AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY term) - 1 AS feature_index, term AS feature_name, doc_count,
        ln((1 + {n_documents}) / (1 + doc_count)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS doc_count FROM {terms} GROUP BY term
        HAVING doc_count >= 2 AND doc_count <= 0.95 * {n_documents}
        ORDER BY sum(tf) DESC, term LIMIT {limit}))"""


def weights(name: str, terms: str, features: str) -> str:
    """Build a CTE for L2-normalized TF-IDF weights (id, feature_index, feature_name, tf, weight)."""
    return f"""{name} AS MATERIALIZED (
    SELECT id, feature_index, feature_name, tf,
        tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {terms} JOIN {features} ON term = feature_name)"""


def vectorizer_fit_ctes(documents: str = "docs", limit: int = 5000) -> tuple[str, ...]:
    """Build the ``terms``, ``features`` and ``weights`` CTEs for a TF-IDF fit on ``documents``."""
    return (
        term_counts("terms", documents),
        dictionary("features", "terms", documents, limit),
        weights("weights", "terms", "features"),
    )


def ngrams(normalized_texts: str) -> str:
    """Build CTEs for length-filtered ``texts`` and their ``grams`` (n, ngram, occurrences, first_seen, pct)."""
    return f"""texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, id, words FROM {normalized_texts} WHERE length(cleaned) > 2),
significant AS (
    SELECT *, lead(word) OVER in_text AS second_word, lead(word, 2) OVER in_text AS third_word
    FROM (SELECT text_no, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WHERE length(word) > 2 AND word NOT IN (SELECT word FROM stop_words)
    WINDOW in_text AS (PARTITION BY text_no ORDER BY place)),
grams AS MATERIALIZED (
    SELECT n, ngram, count(*) AS occurrences, min([id, place]) AS first_seen,
        100 * count(*) / (SELECT count(*) FROM texts) AS pct
    FROM (
        SELECT id, place, unnest([1, 2, 3]) AS n,
            unnest([word, word || ' ' || second_word, word || ' ' || second_word || ' ' || third_word])
                AS ngram
        FROM significant)
    WHERE ngram IS NOT NULL GROUP BY n, ngram)"""


def nearest_centre_ctes(name: str, documents: str) -> tuple[str, ...]:
    """Build CTEs that add cluster_id, sq_distance and cosine for each document's nearest deployed centroid."""
    return (
        term_counts(f"{name}_terms", documents),
        weights(f"{name}_weights", f"{name}_terms", "model_features"),
        f"""{name}_distances AS (
    SELECT id, cluster_id, has_terms,
        has_terms::INT + sq_length - 2 * coalesce(dot, 0) AS sq_distance,
        coalesce(dot, 0) / sqrt(sq_length) AS cosine
    FROM (
        SELECT id, id IN (SELECT id FROM {name}_weights) AS has_terms, c.*
        FROM {documents},
            (SELECT cluster_id, sum(weight * weight) AS sq_length FROM model_centres GROUP BY 1) c)
    LEFT JOIN (
        SELECT id, cluster_id, sum(w.weight * c.weight) AS dot
        FROM {name}_weights w JOIN model_centres c USING (feature_index) GROUP BY ALL
    ) USING (id, cluster_id))""",
        f"""{name} AS MATERIALIZED (
    SELECT * FROM {documents} JOIN (
        SELECT * FROM {name}_distances
        QUALIFY sq_distance <= min(sq_distance) OVER (PARTITION BY id) + 1e-9
    ) USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cluster_id) = 1)""",
    )


LOG_CTES = (text_forms_cte("log", "query_log"),)
ANNOTATED_LOG_CTES = (*LOG_CTES, relevance_cte("judged", "log"))
KEPT_CTES = (*ANNOTATED_LOG_CTES, dedup_relevant_cte("kept", "judged"))
DOCUMENT_CTES = (
    *KEPT_CTES,
    "docs AS MATERIALIZED (SELECT * FROM kept WHERE length(cleaned) > 2)",
)
TFIDF_CTES = (*DOCUMENT_CTES, *vectorizer_fit_ctes())
FEED_CTES = (text_forms_cte("feed", DISTINCT_FEED),)

MERGED_CTES = (
    *KEPT_CTES,
    text_forms_cte("batch", UNSEEN_FEED),
    relevance_cte("judged_batch", "batch"),
    dedup_relevant_cte("arrived", "judged_batch"),
    """merged AS MATERIALIZED (
    SELECT cleaned, k.id, k.text, k.datetime, k.words, k.copies + coalesce(a.copies, 0) AS copies,
        if(a.id IS NULL, 'unchanged', 'updated') AS action
    FROM kept k LEFT JOIN arrived a USING (cleaned)
    UNION ALL
    SELECT cleaned, id, text, datetime, words, copies, 'inserted'
    FROM arrived WHERE cleaned NOT IN (SELECT cleaned FROM kept))""",
)

"""DuckDB SQL equivalents of the dictionary-based vector queries."""

from chatsieve.plans.inputs_sql import (
    DOCUMENT_CTES,
    FEED_CTES,
    KEPT_CTES,
    MERGED_CTES,
    TFIDF_CTES,
    dictionary,
    vectorizer_fit_ctes,
    build_query,
    term_counts,
    text_forms_cte,
    weights,
)
from chatsieve.plans.preprocessing_sql import RECORD_CTES

_SELECT_WEIGHTS = "SELECT id, feature_index, feature_name, weight FROM weights"
_SELECT_COUNTS = (
    "SELECT id, feature_index, feature_name, tf AS occurrences FROM weights"
)

TERM_STATISTICS = build_query(
    *TFIDF_CTES,
    """SELECT term, count(*) AS doc_count, sum(tf)::BIGINT AS total_count,
    CASE WHEN count(*) < 2 THEN 'too_rare'
        WHEN count(*) > 0.95 * (SELECT count(*) FROM docs) THEN 'too_common' ELSE 'eligible'
    END AS status
FROM terms GROUP BY term""",
)

FEATURE_DICTIONARY = build_query(*TFIDF_CTES, "SELECT * FROM features")
VECTORIZE_TFIDF = build_query(*TFIDF_CTES, _SELECT_WEIGHTS)
VECTORIZE_COUNT = build_query(*TFIDF_CTES, _SELECT_COUNTS)

REFRESH_DICTIONARY = build_query(
    *MERGED_CTES,
    "docs AS (SELECT * FROM kept WHERE length(cleaned) > 2)",
    *vectorizer_fit_ctes(),
    "new_docs AS (SELECT * FROM merged WHERE length(cleaned) > 2)",
    term_counts("new_terms", "new_docs"),
    dictionary("new_features", "new_terms", "new_docs"),
    """SELECT feature_name,
    CASE WHEN o.idf IS NULL THEN 'added' WHEN n.idf IS NULL THEN 'dropped' ELSE 'kept' END AS status,
    o.feature_index AS old_index, n.feature_index AS new_index, o.idf AS old_idf, n.idf AS new_idf
FROM features o FULL JOIN new_features n USING (feature_name)""",
)

VECTORIZE_FIRST_ROWS = build_query(
    *KEPT_CTES,
    "docs AS (SELECT * FROM (SELECT * FROM kept ORDER BY id LIMIT 5000) WHERE length(cleaned) > 2)",
    *vectorizer_fit_ctes(),
    _SELECT_COUNTS,
)

VECTORIZE_DOCUMENTS = build_query(
    text_forms_cte(
        "docs", "(SELECT doc_id AS id, text FROM documents WHERE length(text) > 2)"
    ),
    *vectorizer_fit_ctes(),
    "SELECT id AS doc_id, feature_index, feature_name, weight FROM weights",
)

VECTOR_METADATA = build_query(
    *DOCUMENT_CTES,
    """SELECT id, text, datetime, cleaned, removal_reason,
    row_number() OVER (ORDER BY id) - 1 AS vector_index, 'tfidf/sparse' AS vector_file
FROM docs""",
)

_SPARSE_VECTOR_SQL = """coalesce(indices, []) AS feature_indices, coalesce(names, []) AS feature_names,
    coalesce(numbers, []) AS weights
FROM docs LEFT JOIN (
    SELECT id, list(feature_index ORDER BY feature_index) AS indices,
        list(feature_name ORDER BY feature_index) AS names,
        list(weight ORDER BY feature_index) AS numbers
    FROM weights GROUP BY id
) USING (id)"""

LOAD_VECTORS = build_query(
    *TFIDF_CTES,
    f"SELECT id, cleaned, (SELECT count(*) FROM features)::INT AS width, {_SPARSE_VECTOR_SQL}",
)

_RAW_DOCUMENTS = """(
    SELECT file_name, record_no, id AS own_id, text, row_number() OVER (ORDER BY file_name, record_no) - 1 AS id
    FROM records WHERE length(text) > 2)"""

VECTORIZE_EXPORTS = build_query(
    *RECORD_CTES,
    text_forms_cte("docs", _RAW_DOCUMENTS),
    *vectorizer_fit_ctes(),
    f"SELECT file_name, record_no, own_id AS id, text, docs.id AS vector_index, {_SPARSE_VECTOR_SQL}",
)

_LIMITED_TFIDF = (*DOCUMENT_CTES, *vectorizer_fit_ctes(limit=1000))

DENSE_VECTORS = build_query(
    *_LIMITED_TFIDF,
    """SELECT id, [coalesce(numbers[list_position(indices, i)], 0) FOR i IN range(width)] AS vector
FROM (SELECT id, (SELECT count(*) FROM features) AS width FROM docs)
LEFT JOIN (
    SELECT id, list(feature_index) AS indices, list(weight) AS numbers FROM weights GROUP BY id
) USING (id)""",
)

_FEATURE_COLUMNS = ", ".join(
    f"coalesce(max(weight) FILTER (feature_index = {i}), 0) AS feature_{i}"
    for i in range(100)
)

VECTOR_PREVIEW = build_query(
    *_LIMITED_TFIDF,
    f"SELECT {_FEATURE_COLUMNS}, id, cleaned AS text FROM docs LEFT JOIN weights USING (id) GROUP BY ALL",
)

TRANSFORM_NEW_TEXTS = build_query(
    *FEED_CTES,
    term_counts("terms", "feed"),
    weights("weights", "terms", "model_features"),
    _SELECT_WEIGHTS,
)

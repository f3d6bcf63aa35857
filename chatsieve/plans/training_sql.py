"""DuckDB reference SQL for the batch run summary. Trained models have no fixed expected output."""

from chatsieve.plans.inputs_sql import TFIDF_CTES, build_query

RUN_ALL_STEPS = build_query(
    *TFIDF_CTES,
    """SELECT 1 AS step_no, 'preprocess_log' AS step, 'done' AS status, count(*) AS n_items FROM kept
UNION ALL SELECT 2, 'eda_report', 'done', count(*) FROM query_log
UNION ALL SELECT 3, 'vectorize_tfidf', 'done', count(*) FROM docs
UNION ALL SELECT 4, 'vector_report', 'done', count(*) FROM weights""",
)

"""DuckDB reference SQL for each streaming job's expected output after all input is processed."""

from chatsieve.plans.inputs_sql import (
    dedup_relevant_cte,
    relevance_cte,
    ngrams,
    build_query,
    text_forms_cte,
)
from chatsieve.plans.preprocessing_sql import ANNOTATED_RECORD_CTES
from chatsieve.plans.scoring_sql import PREDICTION_CTES
from chatsieve.plans.triage_sql import ANSWER_CTES

_DELIVERIES_CTE = text_forms_cte("deliveries", "incoming_queries")

STREAM_ANSWER_QUERIES = build_query(
    *ANSWER_CTES,
    "SELECT id, datetime, query_type, confidence, is_relevant, priority, response FROM answers",
)

STREAM_PREDICT_CLUSTER = build_query(
    *PREDICTION_CTES, "SELECT p.* FROM incoming_queries JOIN predictions p USING (id)"
)

STREAM_PREPROCESS = build_query(
    _DELIVERIES_CTE,
    relevance_cte("judged", "deliveries"),
    dedup_relevant_cte("kept", "judged"),
    "SELECT cleaned, id, text, datetime, removal_reason, copies FROM kept",
)

STREAM_INGEST_EXPORTS = build_query(
    *ANNOTATED_RECORD_CTES,
    "SELECT file_name, record_no, id, text, datetime, is_relevant, removal_reason FROM judged",
)

STREAM_HOURLY_TYPES = build_query(
    *ANSWER_CTES,
    """SELECT date_trunc('hour', make_timestamp(epoch_us(datetime))) AS hour_start,
    query_type, priority, count(*) AS n_queries
FROM answers WHERE datetime IS NOT NULL GROUP BY ALL""",
)

STREAM_TOP_NGRAMS = build_query(
    _DELIVERIES_CTE,
    ngrams("deliveries"),
    """SELECT n, row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, ngram)::INT AS rank,
    ngram, occurrences
FROM grams QUALIFY rank <= [30, 20, 15][n]""",
)

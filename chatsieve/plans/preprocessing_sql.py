"""DuckDB reference SQL for the preprocessing queries."""

from chatsieve.plans.inputs_sql import (
    ANNOTATED_LOG_CTES,
    KEPT_CTES,
    LOG_CTES,
    MERGED_CTES,
    WHITESPACE_CHARS,
    dedup_relevant_cte,
    relevance_cte,
    build_query,
    text_forms_cte,
)

RECORD_CTES = (
    r"""lines AS (
    SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT file_name, regexp_extract_all(
            regexp_replace(content, '^\x{feff}', ''), '(?:"[^"]*"|[^"\n])*(?:\n|$)') AS found
        FROM log_exports))""",
    r"""split AS MATERIALIZED (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(body || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line, '\r?\n$', '') AS body FROM lines) WHERE body <> '')""",
    """headers AS (
    SELECT file_name, fields AS names,
        if(list_contains(fields, 'text'), 'text', coalesce(fields[2], fields[1])) AS text_column
    FROM split WHERE record_no = 0)""",
    """strings AS (
    SELECT file_name, record_no, len(fields) > len(names) AS rejected,
        if(rejected, NULL, [
            if(f IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None')
                OR regexp_full_match(f, '-?(NaN|nan|1[.]#IND|1[.]#QNAN)'), NULL, f)
            FOR f IN fields]) AS cells,
        cells[list_position(names, 'id')] AS id,
        cells[list_position(names, text_column)] AS text,
        cells[list_position(names, 'datetime')] AS datetime,
        [name FOR name IN names IF name NOT IN ('id', 'datetime', text_column)] AS extra_names,
        [cells[list_position(names, name)] FOR name IN extra_names] AS extra_values
    FROM split JOIN headers USING (file_name) WHERE record_no > 0)""",
    r"""records AS MATERIALIZED (
    SELECT file_name, record_no, rejected,
        if(regexp_full_match(id, '[+-]?\d+'), try_cast(id AS BIGINT), NULL) AS id,
        text,
        if(regexp_full_match(datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_strptime(datetime, '%Y-%m-%d %H:%M:%S'), NULL) AS datetime
    FROM strings)""",
)

ANNOTATED_RECORD_CTES = (
    *RECORD_CTES,
    text_forms_cte("accepted", "(SELECT * FROM records WHERE NOT rejected)"),
    relevance_cte("judged", "accepted"),
)

INGEST_EXPORTS = build_query(*RECORD_CTES, "SELECT * FROM records")

EXPORT_FILE_AUDIT = build_query(
    *RECORD_CTES,
    """SELECT file_name, coalesce(len(names), 0)::INT AS n_columns, text_column,
    count(record_no) AS n_records,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected AND text IS NULL) AS n_null_text,
    count(*) FILTER (NOT rejected AND id IS NULL) AS n_null_id,
    count(*) FILTER (NOT rejected AND datetime IS NULL) AS n_null_datetime
FROM log_exports LEFT JOIN headers USING (file_name) LEFT JOIN records USING (file_name)
GROUP BY ALL""",
)

_OUTPUT_COLUMNS = "id, text, datetime, cleaned, is_relevant, removal_reason"

PREPROCESS_EXPORTS = build_query(
    *ANNOTATED_RECORD_CTES,
    dedup_relevant_cte("kept", "judged", "file_name, record_no"),
    f"""SELECT file_name, record_no, {_OUTPUT_COLUMNS} FROM kept
UNION ALL SELECT file_name, record_no, {_OUTPUT_COLUMNS} FROM judged WHERE NOT is_relevant""",
)

PREPROCESS_LOG = build_query(
    *KEPT_CTES,
    f"""SELECT {_OUTPUT_COLUMNS} FROM kept
UNION ALL SELECT {_OUTPUT_COLUMNS} FROM judged WHERE NOT is_relevant""",
)

LENGTH_COLUMNS = f"""length(coalesce(text, ''))::INT AS n_chars,
    len(regexp_extract_all(coalesce(text, ''), '[^{WHITESPACE_CHARS}]+'))::INT AS n_words"""

CLEAN_TEXT = build_query(
    *LOG_CTES, f"SELECT id, phrase, cleaned, words, {LENGTH_COLUMNS} FROM log"
)

CLASSIFY_RELEVANCE = build_query(
    *ANNOTATED_LOG_CTES, "SELECT id, cleaned, is_relevant, removal_reason FROM judged"
)

DEDUP_CLEANED = build_query(
    *KEPT_CTES, "SELECT cleaned, id, text, datetime, removal_reason, copies FROM kept"
)

DEDUP_REPORT = build_query(
    *KEPT_CTES,
    """SELECT n_rows, n_removed, n_relevant, n_relevant - n_kept AS n_duplicates, n_kept
FROM (
    SELECT count(*) AS n_rows, count(*) FILTER (NOT is_relevant) AS n_removed,
        count(*) FILTER (is_relevant) AS n_relevant, (SELECT count(*) FROM kept) AS n_kept
    FROM judged)""",
)

REMOVAL_REASON_COUNTS = build_query(
    *ANNOTATED_LOG_CTES,
    """SELECT removal_reason, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM judged WHERE NOT is_relevant GROUP BY removal_reason""",
)

TOP_REMOVED_PHRASES = build_query(
    *ANNOTATED_LOG_CTES,
    """SELECT rank, text, n_rows
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, min(id))::INT AS rank,
        coalesce(text, '') AS text, phrase, count(*) AS n_rows
    FROM judged WHERE NOT is_relevant GROUP BY coalesce(text, ''), phrase)
WHERE rank <= 20 AND phrase <> ''""",
)

MERGE_NEW_QUERIES = build_query(*MERGED_CTES, "SELECT * EXCLUDE (words) FROM merged")

MERGE_EXPORTS = build_query(
    *KEPT_CTES,
    *RECORD_CTES,
    text_forms_cte("forms", "records"),
    relevance_cte("uploaded", "forms"),
    """recognised AS (
    SELECT *, id IS NOT NULL AND (id IN (SELECT id FROM query_log)
        OR row_number() OVER (PARTITION BY id ORDER BY file_name, record_no) > 1) AS known
    FROM uploaded)""",
    """outcomes AS (
    SELECT *, CASE WHEN rejected THEN 'rejected'
        WHEN known THEN 'known_id'
        WHEN NOT is_relevant THEN 'removed'
        WHEN cleaned IN (SELECT cleaned FROM kept)
            OR row_number() OVER (PARTITION BY cleaned, known ORDER BY file_name, record_no) > 1 THEN 'duplicate'
        ELSE 'kept' END AS outcome
    FROM recognised)""",
    """SELECT file_name, record_no, o.id, outcome, if(is_stored, cleaned, NULL) AS cleaned,
    if(is_stored, extra_names, NULL) AS extra_names, if(is_stored, extra_values, NULL) AS extra_values
FROM (SELECT *, outcome IN ('kept', 'removed') AS is_stored FROM outcomes) o
JOIN strings USING (file_name, record_no)""",
)

"""DuckDB reference SQL for the triage queries."""

from chatsieve.plans.inputs_sql import (
    FEED_CTES,
    ANNOTATED_LOG_CTES,
    LOG_CTES,
    RELEVANT_REASONS_SQL,
    UNSEEN_FEED,
    build_query,
    text_forms_cte,
    query_type_cte,
)

ANSWER_CTES = (
    *FEED_CTES,
    query_type_cte("typed", "feed"),
    f"""answers AS (
    SELECT id, text, datetime, phrase, query_type,
        CASE query_type
            WHEN 'delivery_and_operator' THEN 0.95 WHEN 'delivery_related' THEN 0.9
            WHEN 'operator_request' THEN 0.85 WHEN 'long_phrase' THEN 0.6
            WHEN 'no_relevant_content' THEN 0.8 ELSE 1
        END::DOUBLE AS confidence,
        query_type IN {RELEVANT_REASONS_SQL} AS is_relevant,
        coalesce(type_name, query_type) AS type_name,
        coalesce(description, 'Неизвестный тип') AS description,
        coalesce(priority, 'low') AS priority, response, alternatives
    FROM typed
    LEFT JOIN query_types USING (query_type) LEFT JOIN answer_templates USING (query_type))""",
)

CLASSIFY_QUERIES = build_query(
    *ANSWER_CTES, "SELECT id, query_type, confidence, is_relevant FROM answers"
)

ANSWER_QUERIES = build_query(
    *ANSWER_CTES, "SELECT * EXCLUDE (datetime, phrase) FROM answers"
)

QUERY_RESULT_CARDS = build_query(
    *ANSWER_CTES,
    """SELECT id, concat_ws(chr(10), repeat('=', 60), 'РЕЗУЛЬТАТ КЛАССИФИКАЦИИ', repeat('=', 60),
    'Тип запроса: ' || type_name,
    'Категория: ' || query_type,
    'Релевантность: ' || if(is_relevant, '[RELEVANT]', '[NOT RELEVANT]'),
    'Приоритет: ' || CASE priority WHEN 'high' THEN '[!!!] ' WHEN 'medium' THEN '[!!] ' ELSE '[!] ' END
        || upper(priority),
    printf('Уверенность: %.1f%%', 100 * confidence),
    'Описание: ' || description,
    'Детали: ' || if(phrase = '', 'Пустой запрос', CASE query_type
        WHEN 'protected_phrase' THEN 'Известная релевантная фраза'
        WHEN 'too_short' THEN 'Запрос слишком короткий'
        WHEN 'exact_greeting' THEN 'Простое приветствие'
        WHEN 'all_non_informative' THEN 'Не содержит полезной информации'
        WHEN 'delivery_and_operator' THEN 'Обнаружены ключевые слова: доставка + оператор'
        WHEN 'delivery_related' THEN 'Обнаружены ключевые слова: доставка'
        WHEN 'operator_request' THEN 'Обнаружены ключевые слова: оператор'
        WHEN 'long_phrase' THEN 'Длинный запрос, может быть релевантным'
        ELSE 'Не обнаружено релевантных ключевых слов' END),
    repeat('=', 60)) AS card
FROM answers""",
)

TRIAGE_BY_PRIORITY = build_query(
    *ANSWER_CTES,
    """SELECT *, 100 * n_queries / sum(n_queries) OVER () AS pct,
    sum(n_queries) OVER (PARTITION BY priority)::BIGINT AS priority_queries
FROM (
    SELECT query_type, priority, is_relevant, response IS NOT NULL AS has_answer, count(*) AS n_queries
    FROM answers GROUP BY ALL)""",
)

PRIORITY_WORKLIST = build_query(
    *ANSWER_CTES,
    """SELECT id,
    row_number() OVER (ORDER BY priority <> 'high', priority <> 'medium', datetime NULLS LAST, id)
        AS queue_no,
    priority, query_type, datetime
FROM answers WHERE is_relevant""",
)

DAILY_TRIAGE_UPSERT = build_query(
    text_forms_cte(
        "messages",
        f"(SELECT DISTINCT *, false AS added FROM query_log UNION ALL SELECT *, true FROM {UNSEEN_FEED})",
    ),
    query_type_cte("typed", "messages"),
    """SELECT make_timestamp(epoch_us(datetime))::DATE AS day, query_type,
    coalesce(priority, 'low') AS priority, count(*) AS n_queries, count(*) FILTER (added) AS n_added
FROM typed LEFT JOIN query_types USING (query_type) GROUP BY ALL""",
)

CLASSIFIER_AGREEMENT = build_query(
    *ANNOTATED_LOG_CTES,
    query_type_cte("typed", "judged"),
    f"""SELECT removal_reason, query_type, count(*) AS n_rows, count(DISTINCT phrase) AS n_phrases,
    bool_and(is_relevant = (query_type IN {RELEVANT_REASONS_SQL})) AS same_relevance,
    min(id) AS example_id, first(text ORDER BY id) AS example_text
FROM typed GROUP BY ALL""",
)

RULE_TERM_HITS = build_query(
    *LOG_CTES,
    """listed AS (
    SELECT DISTINCT kind, term FROM rule_terms
    WHERE rule_set = 'query_type' AND kind IN ('delivery', 'operator'))""",
    """found AS (
    SELECT kind, term, count(*) OVER (PARTITION BY row_no, kind) AS in_row
    FROM (SELECT row_number() OVER () AS row_no, phrase || ' ' || cleaned AS searched FROM log)
    JOIN listed ON contains(searched, term))""",
    """SELECT l.kind, l.term, count(in_row) AS hits, count(*) FILTER (in_row = 1) AS sole_hits,
    EXISTS (FROM listed o WHERE o.kind = l.kind AND o.term <> l.term AND contains(l.term, o.term))
        AS redundant
FROM listed l LEFT JOIN found USING (kind, term) GROUP BY l.kind, l.term""",
)

RULE_CHANGE_IMPACT = build_query(
    *LOG_CTES,
    query_type_cte("once", "log", column="old_type"),
    query_type_cte("twice", "once", "draft", "new_type"),
    """SELECT old_type, new_type, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY old_type) AS pct_of_old, min(id) AS example_id
FROM twice GROUP BY old_type, new_type""",
)

KEYWORD_CANDIDATES = build_query(
    *LOG_CTES,
    query_type_cte("typed", "log"),
    """counted AS (
    SELECT word,
        count(*) FILTER (query_type IN ('long_phrase', 'no_relevant_content')) AS unmatched_rows,
        count(*) AS all_rows
    FROM (SELECT query_type, unnest(list_distinct(words)) AS word FROM typed)
    WHERE length(word) > 2 AND word NOT IN (SELECT word FROM stop_words) GROUP BY word)""",
    """SELECT row_number() OVER (ORDER BY unmatched_rows DESC, word)::INT AS rank, *
FROM counted WHERE unmatched_rows > 0 QUALIFY rank <= 50""",
)

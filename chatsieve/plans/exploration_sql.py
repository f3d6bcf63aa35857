"""DuckDB reference SQL for the exact exploration queries."""

from chatsieve.plans.inputs_sql import (
    LOG_CTES,
    vectorizer_fit_ctes,
    ngrams,
    build_query,
)
from chatsieve.plans.preprocessing_sql import LENGTH_COLUMNS

_STATISTICS_CTE = f"""text_stats AS (
    SELECT count(*) AS n_rows, count(*) - count(text) AS n_null,
        100 * n_null / nullif(n_rows, 0) AS null_pct,
        min(n_chars) AS min_chars, max(n_chars) AS max_chars, avg(n_chars) AS mean_chars,
        quantile_cont(n_chars, 0.25) AS q1_chars, quantile_cont(n_chars, 0.5) AS median_chars,
        quantile_cont(n_chars, 0.75) AS q3_chars,
        min(n_words) AS min_words, max(n_words) AS max_words, avg(n_words) AS mean_words,
        quantile_cont(n_words, 0.5) AS median_words
    FROM (SELECT text, {LENGTH_COLUMNS} FROM query_log))"""

_PHRASES_CTE = """top_phrases AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, min(id))::INT AS rank, phrase,
        phrase[:60] || '...' AS label, count(*) AS n_rows
    FROM log GROUP BY phrase QUALIFY rank <= 20 AND phrase <> '')"""

_NGRAM_CTES = (
    ngrams("log"),
    """ranked AS MATERIALIZED (
    SELECT n, row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, first_seen)::INT AS rank,
        ngram, occurrences, pct
    FROM grams QUALIFY rank <= 50)""",
    "top_ngrams AS (SELECT * FROM ranked WHERE rank <= [30, 20, 15][n])",
    """keywords AS (
    SELECT keyword, bool_or(n = 1) AS in_top_words, bool_or(n = 2) AS in_top_pairs
    FROM (
        SELECT n, unnest(string_split(ngram, ' ')) AS keyword FROM ranked WHERE rank <= [50, 30, 0][n])
    GROUP BY keyword)""",
    """keyword_hits AS (
    SELECT keyword, row_number() OVER (ORDER BY count(*) DESC, keyword)::INT AS rank,
        count(*) AS hits, 100 * count(*) / (SELECT count(*) FROM query_log) AS pct
    FROM (SELECT lower(text) AS lowered FROM query_log) JOIN keywords ON contains(lowered, keyword)
    GROUP BY keyword)""",
)

_KEY_TERM_CTES = (
    "docs AS MATERIALIZED (SELECT row_number() OVER () AS id, words FROM log WHERE length(cleaned) > 2)",
    *vectorizer_fit_ctes(limit=100),
    """key_terms AS (
    SELECT row_number() OVER (ORDER BY round(sum(weight), 7) DESC, feature_name)::INT AS rank,
        feature_name AS term, sum(weight) / (SELECT count(*) FROM docs) AS mean_weight
    FROM weights WHERE (SELECT count(*) FROM docs) > 100 GROUP BY feature_name QUALIFY rank <= 30)""",
)

TEXT_STATS = build_query(_STATISTICS_CTE, "SELECT * FROM text_stats")
TOP_PHRASES = build_query(*LOG_CTES, _PHRASES_CTE, "SELECT * FROM top_phrases")
NGRAM_FREQUENCY = build_query(
    *LOG_CTES, ngrams("log"), "SELECT n, ngram, occurrences, pct FROM grams"
)
TOP_NGRAMS = build_query(*LOG_CTES, *_NGRAM_CTES, "SELECT * FROM top_ngrams")
AUTO_KEYWORDS = build_query(*LOG_CTES, *_NGRAM_CTES, "SELECT * FROM keywords")
KEYWORD_HITS = build_query(*LOG_CTES, *_NGRAM_CTES, "SELECT * FROM keyword_hits")
TOP_TFIDF_TERMS = build_query(*LOG_CTES, *_KEY_TERM_CTES, "SELECT * FROM key_terms")

EDA_REPORT = build_query(
    *LOG_CTES,
    _STATISTICS_CTE,
    _PHRASES_CTE,
    *_NGRAM_CTES,
    *_KEY_TERM_CTES,
    """SELECT 'stats' AS section, item, NULL::INT AS rank, value, NULL::DOUBLE AS pct
FROM (SELECT COLUMNS(*)::DOUBLE FROM text_stats) UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'phrase', phrase, rank, n_rows, NULL FROM top_phrases
UNION ALL SELECT ['word', 'bigram', 'trigram'][n], ngram, rank, occurrences, pct FROM top_ngrams
UNION ALL SELECT 'tfidf', term, rank, mean_weight, NULL FROM key_terms WHERE rank <= 20
UNION ALL SELECT 'keyword_count', 'auto_keywords', NULL, count(*), NULL FROM keywords
UNION ALL SELECT 'keyword', keyword, rank, hits, pct FROM keyword_hits WHERE rank <= 25""",
)

"""Straightforward reference SQL for the corpus queries that can be expressed in DuckDB."""

EXACT_DUPLICATES = r"""WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents)
SELECT doc_id,
    first(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    doc_id = keep_id AS kept,
    sha256(body) AS text_sha256
FROM squeezed"""

REPEATED_PASSAGES = r"""WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS found FROM documents),
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM split),
runs AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT doc_id, place, word, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM runs),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

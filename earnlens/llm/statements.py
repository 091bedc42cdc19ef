"""DuckDB SQL reference implementations of two named queries, used to verify results in tests."""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))
"""

COPIED_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 13 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY content) < doc_id AS is_copy FROM windows
), covered AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

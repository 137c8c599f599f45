"""Simple DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WHITESPACE_TOKEN_PATTERN}) AS w FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(w), 10) AS width, w[i:i + 9] AS words
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 9, 1) + 1)) AS i FROM items WHERE len(w) > 0)
), docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM documents
), onward AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM docs)
), probes AS (
    SELECT doc_id, place, width, ahead[1:width] AS words
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM onward)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM probes JOIN windows USING (width, words)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""

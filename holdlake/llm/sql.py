"""Brute-force DuckDB reference SQL for the corpus queries that have a single correct result."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM items WHERE len(words) > 0
), phrases AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS first, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT row_no, CAST(item_id AS VARCHAR) AS item, unnest(range(first, first + size)) AS place
    FROM phrases JOIN windows USING (size, phrase)
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
        FROM docs
    )
    WHERE next_word IS NOT NULL OR n = 1
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
), components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)
"""

"""What two of the queries return, stated a second time as plain SQL for DuckDB. The tests compare them with it."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(greatest(len(words) - 3, sign(len(words)))), lambda i: array_to_string(words[i + 1:i + 4], ' ')))) AS held
    FROM texts
), members AS MATERIALIZED (
    SELECT doc_id, len(held) AS size, unnest(held) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(held) AS n_shingles, component_id,
    if(len(held) = 0, doc_id, min(doc_id) OVER (PARTITION BY held)) AS representative_id
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

BENCHMARK_LEAKS_SQL = r"""
WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pN][\pL\pN\pM]*') AS words, least(len(words), 5) AS width
    FROM benchmark
), wanted AS (
    SELECT DISTINCT item_id,
        unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS run
    FROM items WHERE width > 0
), texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN][\pL\pN\pM]*') AS words,
        unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
), held AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS run
    FROM texts
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, shared_shingles / item_shingles AS containment
FROM held JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM wanted) USING (run)
GROUP BY doc_id, item_id, item_shingles HAVING 5 * shared_shingles >= 4 * item_shingles"""

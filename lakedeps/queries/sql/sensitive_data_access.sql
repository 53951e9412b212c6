WITH worded AS (SELECT statement_id, $words AS words, $selects_all AS selects_all FROM scanned_statements),
seen AS (
    SELECT *, list_contains(words, split_part(column_name, '.', 1)) AS is_named
    FROM table_reads JOIN worded USING (statement_id) JOIN sensitive_column_spread ON full_name = ref)
SELECT user_name, full_name, column_name, count(*) AS reads, count(*) FILTER (is_named) AS naming_reads,
    max(started_at) AS last_read_at
FROM seen WHERE is_named OR selects_all GROUP BY ALL

-- The scripts, which have no change_id, and the script changes.
SELECT *, $refs AS refs,
    row_number() OVER (PARTITION BY path ORDER BY changed_at NULLS FIRST, change_id) AS version,
    version = count(*) OVER (PARTITION BY path) AS is_last
FROM (
    SELECT *, $full_name AS full_name, $tokens AS tokens
    FROM (
        SELECT path, layer, query, 'put' AS op, NULL AS changed_at, NULL AS change_id FROM scripts
        UNION
        SELECT path, layer, query, op, changed_at, change_id FROM script_changes))

WITH gone AS (
    SELECT full_name AS gone_table, max(changed_at) FILTER (op = 'delete') AS deleted_at
    FROM script_versions GROUP BY full_name HAVING bool_or(op = 'put') AND NOT bool_or(op = 'put' AND is_last))
SELECT gone_table, deleted_at, path, owner_team
FROM gone JOIN version_edges ON source = gone_table AND is_last LEFT JOIN scripts USING (path)

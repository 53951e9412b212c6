WITH first_failures AS (
    SELECT run_id, node, started_at, lag(started_at) OVER in_order AS last_success_at
    FROM named_runs WHERE status IN ('succeeded', 'failed')
    WINDOW in_order AS (PARTITION BY node ORDER BY started_at, run_id)
    QUALIFY status = 'failed' AND lag(status) OVER in_order = 'succeeded'),
watched AS (SELECT target AS node, source AS changed_table FROM edges UNION SELECT node, node FROM first_failures),
all_changes AS (
    SELECT $full_name AS changed_table, 'script' AS changed_part, change_id, op, changed_at FROM script_changes
    UNION
    SELECT (db_name || '.' || table_name).$lower, 'schema', change_id, op, changed_at FROM schema_changes)
SELECT run_id, node AS full_name, started_at, last_success_at, changed_table, changed_part, change_id, op, changed_at
FROM first_failures JOIN watched USING (node) JOIN all_changes USING (changed_table)
WHERE changed_at > last_success_at AND changed_at <= started_at
QUALIFY row_number() OVER (
    PARTITION BY run_id, changed_table, changed_part ORDER BY changed_at DESC, change_id DESC) = 1

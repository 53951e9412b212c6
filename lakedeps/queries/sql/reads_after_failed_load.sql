WITH last_outcomes AS (
    SELECT run_id, ref, ended_at, r.status, user_name, s.started_at AS read_at
    FROM table_reads s
    JOIN named_runs r ON node = ref AND ended_at <= s.started_at AND r.status IN ('succeeded', 'failed')
    QUALIFY row_number() OVER (PARTITION BY statement_id, ref ORDER BY ended_at DESC, run_id DESC) = 1)
SELECT run_id, ref AS full_name, ended_at AS failed_at, count(*) AS reads, count(DISTINCT user_name) AS users,
    max(read_at) AS last_read_at
FROM last_outcomes WHERE status = 'failed' GROUP BY ALL

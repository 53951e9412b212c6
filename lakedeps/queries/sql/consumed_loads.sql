SELECT r.run_id, r.node AS full_name, source AS input, i.run_id AS consumed_run_id
FROM all_runs r
JOIN edges ON target = r.node AND source <> target
JOIN all_runs i ON i.node = source AND i.ended_at <= r.started_at
WHERE r.status = 'succeeded' AND i.status = 'succeeded'
QUALIFY row_number() OVER (PARTITION BY r.run_id, source ORDER BY i.ended_at DESC, i.run_id DESC) = 1

SELECT r.run_id, r.node AS full_name, r.started_at, source AS input, i.run_id AS input_run_id,
    i.ended_at AS input_ended_at
FROM named_runs r
JOIN edges ON target = r.node AND source <> target
JOIN named_runs i ON i.node = source AND i.started_at <= r.started_at AND r.started_at < i.ended_at
QUALIFY row_number() OVER (PARTITION BY r.run_id, source ORDER BY i.ended_at DESC, i.run_id DESC) = 1

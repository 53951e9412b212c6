WITH RECURSIVE behind(run_id, other_id) AS (
    SELECT run_id, run_id FROM all_runs WHERE status = 'succeeded'
    UNION
    SELECT b.run_id, consumed_run_id FROM behind b JOIN consumed_loads c ON c.run_id = other_id)
SELECT r.run_id, r.node AS full_name,
    (SELECT count(*) FROM consumed_loads c WHERE c.run_id = r.run_id) AS consumed,
    (SELECT count(*) FROM edges WHERE target = r.node AND source <> target)
        - (SELECT count(*) FROM consumed_loads c WHERE c.run_id = r.run_id) AS missing,
    oldest.run_id AS oldest_run_id, oldest.started_at AS data_as_of
FROM all_runs r
JOIN (
    SELECT b.run_id, min({'started_at': o.started_at, 'run_id': o.run_id}) AS oldest
    FROM behind b JOIN all_runs o ON o.run_id = other_id GROUP BY ALL) USING (run_id)

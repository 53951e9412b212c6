SELECT DISTINCT run_id, (full_name).$lower AS node, started_at, ended_at, status
FROM (SELECT * FROM load_runs UNION ALL BY NAME SELECT * FROM manual_runs) WHERE ended_at >= started_at

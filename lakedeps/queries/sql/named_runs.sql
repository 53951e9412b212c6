SELECT DISTINCT run_id, (full_name).$lower AS node, started_at, ended_at, status FROM load_runs

WITH loaded AS (SELECT node, max(ended_at) AS loaded_at FROM named_runs WHERE status = 'succeeded' GROUP BY node)
SELECT d.node AS full_name, d.loaded_at, first(u.node ORDER BY u.loaded_at DESC, u.node) AS newest_upstream,
    max(u.loaded_at) AS upstream_loaded_at
FROM lineage_closure JOIN loaded d ON d.node = downstream JOIN loaded u ON u.node = upstream
WHERE u.loaded_at > d.loaded_at GROUP BY d.node, d.loaded_at

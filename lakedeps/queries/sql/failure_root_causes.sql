WITH RECURSIVE failed AS (
    SELECT started_at::DATE AS run_date, node FROM named_runs
    GROUP BY ALL HAVING last(status ORDER BY started_at, run_id) = 'failed'),
kept AS (
    SELECT s.run_date, source, target
    FROM edges JOIN failed s ON s.node = source JOIN failed t ON t.node = target AND t.run_date = s.run_date
    WHERE source <> target),
reached(run_date, root, node, hops) USING KEY (run_date, root, node) AS (
    SELECT f.run_date, node, node, 0 FROM failed f ANTI JOIN kept e ON e.run_date = f.run_date AND e.target = f.node
    UNION ALL
    SELECT DISTINCT r.run_date, r.root, e.target, r.hops + 1
    FROM reached r JOIN kept e ON e.run_date = r.run_date AND e.source = r.node
    ANTI JOIN recurring.reached k ON k.run_date = r.run_date AND k.root = r.root AND k.node = e.target)
SELECT run_date, root, count(*) - 1 AS affected, max(hops) AS depth FROM reached GROUP BY ALL

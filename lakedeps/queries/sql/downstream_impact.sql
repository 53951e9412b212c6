WITH RECURSIVE reached(node, hops, via, route) USING KEY (node) AS (
    SELECT 'bronze.calendar', 0, NULL::VARCHAR, 'bronze.calendar'
    UNION ALL
    SELECT e.target, min(r.hops) + 1, min(r.node), arg_min(r.route, r.node) || ' > ' || e.target
    FROM reached r JOIN edges e ON e.source = r.node ANTI JOIN recurring.reached k ON k.node = e.target
    GROUP BY e.target)
SELECT node, hops, via, route, owner_team FROM reached LEFT JOIN script_tables ON full_name = node WHERE hops > 0

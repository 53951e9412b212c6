WITH RECURSIVE reached(full_name, hops, cause) USING KEY (full_name) AS (
    SELECT DISTINCT v.full_name, 0, v.full_name
    FROM script_versions v LEFT JOIN scanned_scripts s USING (path)
    WHERE is_last AND op = 'put' AND v.tokens IS DISTINCT FROM s.tokens
    UNION ALL
    SELECT e.target, min(r.hops) + 1, min(r.cause)
    FROM reached r JOIN version_edges e ON e.source = r.full_name AND e.is_last
    ANTI JOIN recurring.reached k ON k.full_name = e.target
    GROUP BY 1)
SELECT * FROM reached

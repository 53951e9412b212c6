WITH RECURSIVE reached(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.upstream, e.target, r.hops + 1
    FROM reached r JOIN edges e ON e.source = r.downstream
    ANTI JOIN recurring.reached k ON k.upstream = r.upstream AND k.downstream = e.target)
SELECT * FROM reached WHERE upstream <> downstream

WITH RECURSIVE shares AS (
    SELECT source, target, 1 / count(*) OVER (PARTITION BY target) AS share FROM edges WHERE source <> target),
scores(node, score, iteration) AS (
    SELECT node, 1 / count(*) OVER (), 0 FROM nodes
    UNION ALL
    SELECT node,
        0.85 * coalesce(received, 0)
            + (0.15 + 0.85 * sum(CASE WHEN node IN (SELECT target FROM shares) THEN 0 ELSE score END) OVER ())
            / count(*) OVER (),
        iteration + 1
    FROM scores
    LEFT JOIN (SELECT source, sum(score * share) AS received FROM scores JOIN shares ON target = node GROUP BY source)
        ON source = node
    WHERE iteration < 20)
SELECT node, score FROM scores WHERE iteration = 20

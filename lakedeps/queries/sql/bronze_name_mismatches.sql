SELECT path, full_name, string_agg(DISTINCT target, ' ' ORDER BY target) AS edge_targets,
    EXISTS (SELECT 1 FROM edge_mentions o WHERE o.target = m.full_name AND o.path <> m.path) AS fed_elsewhere,
    (SELECT count(*) FROM edges e WHERE e.source = m.full_name) AS readers
FROM edge_mentions m WHERE layer = 'bronze'
GROUP BY path, full_name HAVING NOT bool_or(target = full_name)

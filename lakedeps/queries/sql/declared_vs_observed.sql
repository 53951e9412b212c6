SELECT source, target,
    CASE WHEN o.source IS NULL THEN 'declared_only' WHEN e.source IS NULL THEN 'observed_only'
        ELSE 'both' END AS verdict,
    coalesce(statements, 0) AS statements, last_seen
FROM edges e FULL JOIN observed_lineage o USING (source, target)
WHERE target IN (SELECT target FROM observed_lineage
    INTERSECT SELECT full_name FROM script_tables WHERE layer <> 'bronze')

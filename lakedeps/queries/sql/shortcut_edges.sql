SELECT source, target, min(node) AS witness
FROM group_edges
JOIN lineage_closure b ON b.downstream = target
JOIN lineage_closure a ON a.upstream = source AND a.downstream = b.upstream
JOIN node_groups ON node = b.upstream AND group_name NOT IN (source_group, target_group)
GROUP BY ALL

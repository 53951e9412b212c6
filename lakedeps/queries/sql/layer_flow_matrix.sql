SELECT coalesce(s.kind, 'all') AS source_kind, coalesce(t.kind, 'all') AS target_kind,
    count(*) AS edges, count(DISTINCT source) AS sources, count(DISTINCT target) AS targets
FROM edges JOIN lineage_graph_export s ON s.node = source JOIN lineage_graph_export t ON t.node = target
GROUP BY CUBE (s.kind, t.kind) HAVING count(*) > 0

SELECT node, least(node, min(b.upstream)) AS group_name, count(b.upstream) + 1 AS group_size
FROM lineage_graph_export
LEFT JOIN lineage_closure a ON a.upstream = node
LEFT JOIN lineage_closure b ON b.upstream = a.downstream AND b.downstream = node
GROUP BY node

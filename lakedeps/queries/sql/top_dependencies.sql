SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY readers DESC, node))::INT AS position, node, readers,
    readers / sum(readers) OVER (PARTITION BY kind) AS share
FROM reader_counts JOIN lineage_graph_export ON node = full_name
QUALIFY position <= 20

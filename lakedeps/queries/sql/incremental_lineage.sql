SELECT source, target, count(*) AS script_count FROM version_edges WHERE is_last GROUP BY ALL

SELECT source AS ref, count(*) AS readers, min(target) AS first_reader
FROM edges
WHERE contains(source, '.')
    AND source NOT IN (SELECT full_name FROM script_tables UNION SELECT full_name FROM catalog_tables)
GROUP BY source

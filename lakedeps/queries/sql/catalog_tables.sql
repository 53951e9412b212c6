SELECT db_name, table_name, full_name, readable,
    CASE WHEN readable THEN coalesce(leaves, 0)::INT END AS column_count,
    CASE WHEN readable THEN coalesce(deepest, 0) END AS max_depth
FROM schema_versions
LEFT JOIN (SELECT version, count(*) AS leaves, max(depth) AS deepest FROM schema_leaves GROUP BY version)
    USING (version)
WHERE change_id IS NULL

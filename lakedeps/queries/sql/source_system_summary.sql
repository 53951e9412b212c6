WITH used AS (
    SELECT source, count(*) AS mentions, count(DISTINCT bronze_table) AS fed,
        count(DISTINCT bronze_table) FILTER (feeders > 1) AS shared
    FROM (SELECT *, count(DISTINCT source) OVER (PARTITION BY bronze_table) AS feeders FROM bronze_sources)
    GROUP BY source)
SELECT coalesce(source, source_name) AS source, source_name IS NOT NULL AS registered, kind, retired,
    coalesce(mentions, 0) AS mentions, coalesce(fed, 0) AS fed_tables, coalesce(shared, 0) AS shared_tables
FROM used FULL JOIN source_systems ON source = source_name

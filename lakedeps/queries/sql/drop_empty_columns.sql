SELECT layer, column_name, count(*) FILTER (size > 0) AS filled_rows, filled_rows > 0 AS kept
FROM (
    SELECT layer, unnest(['path', 'query', 'owner_team', 'description', 'tables_from']) AS column_name,
        unnest([len(path), len(query), len(owner_team), len(description),
            len(CASE WHEN layer = 'bronze' THEN refs ELSE $lake_refs END)]) AS size
    FROM scanned_scripts)
GROUP BY layer, column_name

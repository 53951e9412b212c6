SELECT layer, (path).$lower AS path, full_name, (query).$lower AS query,
    unnest(CASE WHEN len(listed) = 0 THEN [NULL] ELSE listed END) AS tables_from
FROM (SELECT *, CASE WHEN layer = 'bronze' THEN refs ELSE $lake_refs END AS listed FROM scanned_scripts)

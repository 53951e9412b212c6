SELECT DISTINCT path, version, change_id, is_last, $source AS source, $target AS target
FROM (SELECT *, unnest(refs) AS ref FROM script_versions WHERE op = 'put')
WHERE $gives_edge

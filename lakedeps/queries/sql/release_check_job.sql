WITH RECURSIVE held AS (
    SELECT false AS is_after, * FROM script_versions WHERE change_id IS NULL
    UNION ALL
    SELECT true, * FROM script_versions WHERE is_last AND op = 'put'),
links AS (
    SELECT DISTINCT is_after, path, $source AS source, $target AS target
    FROM (SELECT is_after, path, layer, full_name, unnest(refs) AS ref FROM held) WHERE $gives_edge),
ways_back(is_after, target, source) AS (
    SELECT is_after, source, target FROM links
    UNION
    SELECT is_after, w.target, l.target FROM ways_back w JOIN links l USING (is_after, source)),
defined(is_after, source) AS (
    SELECT * FROM (
        SELECT is_after, full_name FROM held
        UNION SELECT false, TableMapping FROM all_columns
        UNION SELECT true, TableMapping FROM merge_column_inventory)),
faults(is_after, fault, full_name, detail) AS (
    SELECT * FROM (
        SELECT is_after, 'dangling', target, source
        FROM links ANTI JOIN defined USING (is_after, source) WHERE contains(source, '.')
        UNION
        SELECT is_after, 'cycle', target, source
        FROM links SEMI JOIN ways_back USING (is_after, source, target) WHERE source <> target
        UNION
        SELECT is_after, 'layer', full_name, ref
        FROM held h JOIN version_violations v ON h.path = v.path AND h.change_id IS NOT DISTINCT FROM v.change_id
        WHERE rule IS NOT NULL
        UNION
        SELECT is_after, 'collision', full_name, path
        FROM held QUALIFY count(*) OVER (PARTITION BY is_after, full_name) > 1
        UNION
        SELECT true, 'lost_column', target, source || '.' || column_name
        FROM schema_drift d JOIN links ON source = d.full_name JOIN held USING (is_after, path)
        WHERE is_after AND drift = 'removed' AND source <> target
            AND list_contains($words, split_part(column_name, '.', 1))))
SELECT fault, full_name, detail,
    CASE WHEN min(is_after) THEN 'introduced' WHEN max(is_after) THEN 'standing' ELSE 'mended' END AS verdict
FROM faults GROUP BY ALL

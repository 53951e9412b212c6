SELECT DISTINCT change_id, path, layer, changed_at, ref,
    CASE
        WHEN list_position(['bronze', 'silver', 'gold'], prefix) > list_position(['bronze', 'silver', 'gold'], layer)
            THEN 'reads_later_layer'
        WHEN layer = 'gold' AND prefix = 'bronze' THEN 'skips_silver'
        WHEN layer <> 'bronze' AND prefix IN (SELECT source_name FROM source_systems) THEN 'reads_source'
    END AS rule
FROM (
    SELECT *, translate(split_part(ref, '.', 1), '"`[]', '') AS prefix
    FROM (SELECT *, unnest(refs) AS ref FROM script_versions WHERE op = 'put')
    WHERE len(string_split(ref, '.')) = 2)

WITH RECURSIVE fields AS (
    SELECT version, NULL::VARCHAR AS name, try_cast(schema_json AS JSON) AS type, 0 AS depth
    FROM schema_versions WHERE readable AND op = 'put'
    UNION ALL
    SELECT version, concat_ws('.', name, field ->> 'name'), json_extract(field, '/type'), depth + 1
    FROM (SELECT *, unnest(json_extract(type, '$.fields[*]')) AS field FROM fields WHERE (type ->> 'type') = 'struct'))
SELECT version, db_name, table_name, full_name, change_id, (name).$lower AS column_name,
    coalesce(type ->> 'type', type ->> '$') AS type, depth
FROM fields JOIN schema_versions USING (version)
WHERE (fields.type ->> 'type') IS DISTINCT FROM 'struct'

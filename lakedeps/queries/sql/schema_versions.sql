-- The listed schemas, which have no change_id, and the schema changes.
SELECT row_number() OVER () AS version, *, (db_name || '.' || table_name).$lower AS full_name,
    coalesce(try(json_extract_string(schema_json, '/type') = 'struct' AND json_type(schema_json, '/fields') = 'ARRAY'),
        false) AS readable
FROM (
    SELECT db_name, table_name, schema_json, 'put' AS op, NULL AS changed_at, NULL AS change_id
    FROM table_schemas WHERE NOT is_temporary
    UNION
    SELECT db_name, table_name, schema_json, op, changed_at, change_id FROM schema_changes)
WHERE db_name NOT IN ('default', 'staging')

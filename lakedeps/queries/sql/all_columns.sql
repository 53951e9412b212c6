SELECT (db_name).$lower AS "Database", (table_name).$lower AS TableName,
    column_name AS ColumnName, full_name AS TableMapping
FROM schema_leaves WHERE change_id IS NULL

SELECT db_name, table_name, column_name, type, depth FROM schema_leaves WHERE change_id IS NULL

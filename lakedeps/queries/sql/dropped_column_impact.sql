SELECT full_name, column_name, drift, path, owner_team, reader_table
FROM schema_drift JOIN table_readers ON source = full_name
WHERE drift <> 'added' AND list_contains(words, split_part(column_name, '.', 1))

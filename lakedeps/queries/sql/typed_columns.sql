SELECT full_name, column_name, min(type) AS type FROM schema_leaves WHERE change_id IS NULL GROUP BY ALL

SELECT source, target, s.column_name, s.type AS source_type, t.type AS target_type, s.type <> t.type AS type_changed
FROM edges
JOIN typed_columns s ON s.full_name = source
JOIN typed_columns t ON t.full_name = target AND t.column_name = s.column_name
WHERE source <> target

SELECT layer, name, (max(len(listed)) OVER (PARTITION BY layer))::INT AS width,
    len(listed)::INT AS filled, array_to_string(listed, ' ') AS cells
FROM manifest_records

SELECT layer, name, path, query, array_to_string(listed, ' ') AS refs FROM manifest_records

SELECT path, generate_subscripts(tokens, 1)::INT AS position, unnest(tokens) AS token FROM scanned_scripts

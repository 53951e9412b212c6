SELECT path, layer, full_name, owner_team, generate_subscripts(refs, 1)::INT AS position, unnest(refs) AS ref
FROM scanned_scripts

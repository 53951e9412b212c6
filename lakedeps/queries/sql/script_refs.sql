SELECT path, layer, position, ref,
    ref NOT IN ('to_date', 'sysdate') AS is_source, regexp_matches(ref, '(bronze|silver|gold)\.') AS is_lake
FROM script_mentions

SELECT path, layer, ref
FROM scripts LEFT JOIN (SELECT DISTINCT path, ref FROM script_refs WHERE is_lake) USING (path)

WITH pieces AS (
    SELECT full_name AS target, string_split(translate(unnest(string_split(ref, ',')), '"`[]', ''), '.') AS segments
    FROM script_mentions WHERE layer <> 'bronze'),
resolved AS (SELECT DISTINCT segments[-2] || '.' || segments[-1] AS source, target FROM pieces WHERE len(segments) > 1)
SELECT r.*, e.source IS NULL AS recovered
FROM resolved r LEFT JOIN edges e ON e.source = r.source AND e.target = r.target
WHERE r.source IN (SELECT full_name FROM catalog_tables)

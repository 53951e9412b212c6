WITH deployed AS (
    SELECT DISTINCT full_name, true AS listed FROM catalog_tables
        WHERE (db_name).$lower IN ('bronze', 'silver', 'gold'))
SELECT full_name, CASE WHEN listed THEN 'no_script' ELSE 'not_deployed' END AS gap,
    path, coalesce(readers, 0) AS readers
FROM script_tables FULL JOIN deployed USING (full_name) LEFT JOIN reader_counts USING (full_name)
WHERE path IS NULL OR listed IS NULL

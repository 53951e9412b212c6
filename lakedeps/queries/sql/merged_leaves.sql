WITH deciding AS (
    SELECT version FROM schema_versions WHERE readable OR op = 'delete'
    QUALIFY rank() OVER (PARTITION BY full_name ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
SELECT * FROM schema_leaves JOIN deciding USING (version)

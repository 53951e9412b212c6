WITH queried AS (SELECT ref FROM table_reads WHERE written_name IS NULL)
SELECT t.full_name, coalesce(readers, 0) AS readers,
    (SELECT count(*) FROM named_runs r WHERE r.node = t.full_name) AS runs
FROM script_tables t LEFT JOIN reader_counts USING (full_name)
WHERE t.full_name NOT IN (SELECT ref FROM queried
    UNION SELECT upstream FROM lineage_closure JOIN queried ON ref = downstream)

SELECT full_name, count(ref) AS reads, count(DISTINCT user_name) AS users, max(started_at) AS last_read_at
FROM script_tables LEFT JOIN table_reads ON ref = full_name GROUP BY full_name

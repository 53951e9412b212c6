SELECT ref AS source, written_name AS target, count(*) AS statements,
    min(started_at) AS first_seen, max(started_at) AS last_seen
FROM table_reads WHERE written_name IS NOT NULL GROUP BY ALL

WITH RECURSIVE flagged AS (
    SELECT full_name, coalesce(readers, 0) > 15 AS shared FROM script_tables LEFT JOIN reader_counts USING (full_name)),
links AS (
    SELECT unnest([source, target]) AS one, unnest([target, source]) AS other
    FROM edges JOIN flagged s ON s.full_name = source JOIN flagged t ON t.full_name = target
    WHERE NOT s.shared AND NOT t.shared),
smallest(full_name, group_name) USING KEY (full_name) AS (
    SELECT full_name, full_name FROM flagged
    UNION ALL
    SELECT other, min(s.group_name)
    FROM smallest s JOIN links ON one = s.full_name JOIN recurring.smallest k ON k.full_name = other
    WHERE s.group_name < k.group_name GROUP BY other)
SELECT full_name, shared, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM flagged JOIN smallest USING (full_name)

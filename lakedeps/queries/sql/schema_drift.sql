SELECT full_name, column_name,
    CASE WHEN o.type IS NULL THEN 'added' WHEN n.type IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    o.type AS old_type, n.type AS new_type
FROM typed_columns o
FULL JOIN (SELECT full_name, column_name, min(type) AS type FROM merged_leaves GROUP BY ALL) n
    USING (full_name, column_name)
WHERE o.type IS DISTINCT FROM n.type

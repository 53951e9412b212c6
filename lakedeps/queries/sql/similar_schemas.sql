WITH sized AS (SELECT *, count(*) OVER (PARTITION BY full_name) AS size FROM typed_columns QUALIFY size >= 8),
pairs AS (
    SELECT a.full_name AS table_a, b.full_name AS table_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.column_name = b.column_name AND a.full_name < b.full_name
    GROUP BY a.full_name, b.full_name, a.size, b.size HAVING jaccard >= 0.8)
SELECT *, EXISTS (
    SELECT 1 FROM edges WHERE least(source, target) = table_a AND greatest(source, target) = table_b) AS linked
FROM pairs

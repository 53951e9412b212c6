SELECT (r.full_name).$lower AS full_name, (r.column_name).$lower AS column_name,
    last(is_sensitive ORDER BY reviewed_at, review_id) AS verdict
FROM column_reviews r WHERE is_sensitive IS NOT NULL GROUP BY 1, 2

SELECT source AS full_name, count(*) AS readers FROM edges WHERE source <> target GROUP BY source

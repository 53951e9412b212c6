SELECT statement_id, user_name, status, started_at, written_name, unnest($lake_refs) AS ref FROM scanned_statements

SELECT * FROM statement_touches WHERE status = 'succeeded'

"""Column expressions for SQL text, table names, schemas and timestamps."""

SELECT 'all_columns' AS table_name, count(*) AS row_count, 1 AS saved_by_run FROM all_columns
UNION ALL SELECT 'bronze_tables', count(*), 1 FROM bronze_tables
UNION ALL SELECT 'bronze_sources', count(*), 1 FROM bronze_sources
UNION ALL SELECT 'silver_tables', count(*), 1 FROM silver_tables
UNION ALL SELECT 'gold_tables', count(*), 2 FROM gold_tables
UNION ALL SELECT 'dl_table_lineage', count(*), 2 FROM table_lineage

SELECT source AS "Source", bronze_table AS "Target" FROM bronze_sources
UNION ALL
SELECT tables_from, full_name FROM layer_rows WHERE layer <> 'bronze' AND tables_from IS NOT NULL

SELECT path AS GoldPath, full_name AS GoldTableName, query AS GoldQuery, tables_from
FROM layer_rows WHERE layer = 'gold'

SELECT path AS SilverPath, full_name AS SilverTableName, query AS SilverQuery, tables_from
FROM layer_rows WHERE layer = 'silver'

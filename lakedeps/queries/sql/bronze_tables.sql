SELECT path AS BronzePath, full_name AS BronzeTableName, query AS BronzeQuery, tables_from
FROM layer_rows WHERE layer = 'bronze'

SELECT layer, (row_number() OVER (PARTITION BY layer ORDER BY name))::INT AS position, name, cells
FROM wide_dependencies QUALIFY position <= 5

SELECT full_name, column_name, count(path) AS readers,
    count(*) FILTER (list_contains(words, split_part(column_name, '.', 1))) AS naming_readers,
    count(*) FILTER (selects_all) AS star_readers
FROM typed_columns LEFT JOIN table_readers ON source = full_name GROUP BY ALL

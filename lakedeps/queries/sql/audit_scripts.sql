SELECT layer, count(path) AS paths, count($name) AS names, count(query) AS texts,
    count(DISTINCT $name) AS distinct_names, paths = names AND names = texts AS agree
FROM scripts GROUP BY layer

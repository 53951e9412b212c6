SELECT * FROM dependency_lists QUALIFY path = max(path) OVER (PARTITION BY layer, name)

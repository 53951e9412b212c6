SELECT full_name, min(layer) AS layer, min(path) AS path, min(owner_team) AS owner_team
FROM scanned_scripts GROUP BY full_name

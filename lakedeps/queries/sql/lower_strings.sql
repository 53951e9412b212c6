SELECT (path).$lower AS path, layer, (query).$lower AS query,
    (owner_team).$lower AS owner_team, (description).$lower AS description
FROM scripts

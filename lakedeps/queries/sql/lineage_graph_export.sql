SELECT node,
    CASE WHEN NOT contains(node, '.') THEN 'source'
        WHEN split_part(node, '.', 1) IN ('bronze', 'silver', 'gold') THEN split_part(node, '.', 1)
        ELSE 'other' END AS kind,
    full_name IS NOT NULL AS has_script, owner_team,
    (SELECT count(*) FROM edges WHERE target = node) AS in_degree,
    (SELECT count(*) FROM edges WHERE source = node) AS out_degree,
    coalesce((SELECT string_agg(source, ' ' ORDER BY source) FROM edges WHERE target = node), '') AS inputs
FROM (SELECT node FROM nodes UNION SELECT full_name FROM script_tables) LEFT JOIN script_tables ON full_name = node

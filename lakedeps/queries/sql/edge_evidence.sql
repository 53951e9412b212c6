SELECT source, target, path, owner_team, count(*) AS mentions, min(position) AS first_position
FROM edge_mentions GROUP BY ALL

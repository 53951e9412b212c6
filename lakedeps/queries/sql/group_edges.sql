SELECT source, target, s.group_name AS source_group, t.group_name AS target_group
FROM edges JOIN node_groups s ON s.node = source JOIN node_groups t ON t.node = target
WHERE source_group <> target_group

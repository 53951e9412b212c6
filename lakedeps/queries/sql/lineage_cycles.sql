SELECT *, node IN (SELECT source FROM edges WHERE source = target) AS self_loop
FROM node_groups WHERE group_size > 1 OR self_loop

WITH RECURSIVE walks(group_name, wave) AS (
    SELECT group_name, 0 FROM node_groups
    UNION
    SELECT target_group, wave + 1 FROM walks JOIN group_edges ON source_group = group_name)
SELECT node, group_name, max(wave) AS wave FROM node_groups JOIN walks USING (group_name) GROUP BY ALL

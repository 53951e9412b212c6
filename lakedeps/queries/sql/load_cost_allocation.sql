WITH RECURSIVE links AS (SELECT DISTINCT source_group, target_group FROM group_edges),
own AS (
    SELECT group_name, coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) // 1000000), 0)::BIGINT AS own_seconds,
        (SELECT count(*) FROM links WHERE source_group = group_name) AS consumers
    FROM node_groups LEFT JOIN all_runs USING (node) GROUP BY group_name),
passed(group_name, seconds) AS (
    SELECT group_name, own_seconds::DOUBLE FROM own
    UNION ALL
    SELECT target_group, sum(seconds / consumers)
    FROM passed JOIN own USING (group_name) JOIN links ON source_group = group_name GROUP BY target_group)
SELECT group_name, owner_team, own_seconds, consumers, sum(seconds) AS total_seconds
FROM own JOIN passed USING (group_name) JOIN lineage_graph_export ON node = group_name GROUP BY ALL

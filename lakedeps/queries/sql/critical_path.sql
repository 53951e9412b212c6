WITH RECURSIVE timed AS (
    SELECT g.node, group_name, coalesce(max(epoch_us(ended_at) - epoch_us(started_at)) // 1000000, 0) AS load_seconds
    FROM node_groups g LEFT JOIN named_runs r ON r.node = g.node AND status = 'succeeded' AND ended_at >= started_at
    GROUP BY ALL),
took AS (SELECT group_name, sum(load_seconds)::BIGINT AS seconds FROM timed GROUP BY ALL),
heads(group_name, work) AS (
    SELECT group_name, 0::BIGINT FROM took
    UNION
    SELECT target_group, work + seconds
        FROM heads JOIN took USING (group_name) JOIN group_edges ON source_group = group_name),
tails(group_name, work) AS (
    SELECT group_name, 0::BIGINT FROM took
    UNION
    SELECT source_group, work + seconds
        FROM tails JOIN took USING (group_name) JOIN group_edges ON target_group = group_name)
SELECT node, load_seconds, head AS start_second, head + seconds AS finish_second,
    max(head + seconds) OVER () - head - seconds - tail AS slack_seconds
FROM timed JOIN took USING (group_name)
JOIN (SELECT group_name, max(work) AS head FROM heads GROUP BY ALL) USING (group_name)
JOIN (SELECT group_name, max(work) AS tail FROM tails GROUP BY ALL) USING (group_name)

SELECT source, target, diff, count(*) AS script_count, min(path) AS path
FROM (
    SELECT *, 'added' AS diff FROM version_edges WHERE is_last
    UNION ALL
    SELECT *, 'removed' FROM version_edges WHERE change_id IS NULL)
GROUP BY source, target, diff QUALIFY count(*) OVER (PARTITION BY source, target) = 1

WITH described AS (
    SELECT *, coalesce(given, []) AS edge_list
    FROM script_versions
    LEFT JOIN (SELECT path, version, list(source || ' ' || target) AS given FROM version_edges GROUP BY ALL)
        USING (path, version)),
compared AS (
    SELECT n, o,
        len(list_filter(n.edge_list, lambda e: NOT list_contains(coalesce(o.edge_list, []), e)))::INT AS edges_added,
        len(list_filter(coalesce(o.edge_list, []), lambda e: NOT list_contains(n.edge_list, e)))::INT AS edges_removed
    FROM described n LEFT JOIN described o ON o.path = n.path AND o.version = n.version - 1 AND o.op = 'put'
    WHERE n.change_id IS NOT NULL)
SELECT n.change_id, n.path,
    CASE WHEN n.op = 'delete' AND o.op IS NULL THEN 'ignored' WHEN n.op = 'delete' THEN 'deleted'
        WHEN o.op IS NULL THEN 'created' WHEN n.query IS NOT DISTINCT FROM o.query THEN 'unchanged'
        WHEN n.tokens = o.tokens THEN 'cosmetic' WHEN edges_added + edges_removed = 0 THEN 'logic'
        ELSE 'rewired' END AS kind,
    edges_added, edges_removed
FROM compared

WITH RECURSIVE reached(full_name, column_name, hops, origin) USING KEY (full_name, column_name) AS (
    SELECT full_name, column_name, 0, full_name
    FROM column_verdicts JOIN typed_columns USING (full_name, column_name) WHERE verdict
    UNION ALL
    SELECT l.target, l.column_name, min(r.hops) + 1, min(r.origin)
    FROM reached r JOIN column_lineage_by_name l ON l.source = r.full_name AND l.column_name = r.column_name
    ANTI JOIN recurring.reached k ON k.full_name = l.target AND k.column_name = l.column_name
    GROUP BY 1, 2)
SELECT full_name, column_name, verdict, hops, origin
FROM reached LEFT JOIN column_verdicts USING (full_name, column_name)

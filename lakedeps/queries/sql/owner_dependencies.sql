WITH pairs AS (
    SELECT s.owner_team AS provider, t.owner_team AS consumer, count(*) AS edges,
        count(DISTINCT source) AS provided_tables, count(DISTINCT target) AS consuming_tables
    FROM edges JOIN script_tables s ON s.full_name = source JOIN script_tables t ON t.full_name = target
    WHERE s.owner_team <> t.owner_team GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM pairs r WHERE r.provider = p.consumer AND r.consumer = p.provider) AS mutual
FROM pairs p

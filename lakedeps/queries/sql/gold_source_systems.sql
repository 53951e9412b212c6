SELECT full_name, count(upstream) AS source_count, coalesce(string_agg(upstream, ' ' ORDER BY upstream), '') AS sources,
    count(*) FILTER (retired) AS retired_count, min(hops) AS nearest_hops
FROM script_tables
LEFT JOIN lineage_closure ON downstream = full_name AND NOT contains(upstream, '.')
LEFT JOIN source_systems ON source_name = upstream
WHERE layer = 'gold' GROUP BY full_name

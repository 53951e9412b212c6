SELECT column_name, sum(uses)::BIGINT AS tables,
    (SELECT count(DISTINCT "Database") FROM all_columns WHERE ColumnName = column_name) AS databases,
    count(*) AS types, first(type ORDER BY uses DESC, type) AS usual_type, (sum(uses) - max(uses))::BIGINT AS deviating
FROM (SELECT column_name, type, count(*) AS uses FROM typed_columns GROUP BY ALL)
GROUP BY column_name

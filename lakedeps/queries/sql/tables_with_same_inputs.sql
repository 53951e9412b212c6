SELECT target AS full_name, min(target) OVER same AS group_name, count(*) OVER same AS group_size,
    len(inputs) AS input_count
FROM (SELECT target, list(source ORDER BY source) AS inputs FROM modelled_edges GROUP BY target HAVING count(*) > 1)
WINDOW same AS (PARTITION BY inputs) QUALIFY group_size > 1

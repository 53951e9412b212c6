SELECT path, layer, ref,
    CASE WHEN ref IN ('to_date', 'sysdate') THEN 'stop_word' WHEN NOT contains(ref, '.') THEN 'unqualified'
        WHEN layer = 'bronze' THEN 'too_many_dots' ELSE 'outside_lake' END AS reason,
    count(*) AS occurrences
FROM script_mentions WHERE NOT ($gives_edge) GROUP BY ALL

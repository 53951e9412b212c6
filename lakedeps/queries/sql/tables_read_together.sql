WITH counted AS (SELECT *, count(*) OVER (PARTITION BY source) AS readers FROM modelled_edges)
SELECT a.source AS table_a, b.source AS table_b, count(*) AS shared_readers,
    count(*) / (a.readers + b.readers - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.target = b.target AND a.source < b.source
GROUP BY a.source, b.source, a.readers, b.readers HAVING count(*) > 1

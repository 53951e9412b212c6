-- Each version gives its edges until the next one; spans that touch or overlap form one period.
WITH lifetimes AS (
    SELECT path, version, coalesce(changed_at, '-infinity') AS opens,
        coalesce(lead(changed_at) OVER (PARTITION BY path ORDER BY version), 'infinity') AS closes
    FROM script_versions),
spans AS (
    SELECT source, target, opens, max(closes) AS closes
    FROM version_edges JOIN lifetimes USING (path, version) WHERE opens < closes GROUP BY ALL),
marked AS (
    SELECT *, coalesce(opens > max(closes) OVER (
        PARTITION BY source, target ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
    FROM spans)
SELECT source, target, period_no,
    nullif(min(opens), '-infinity') AS valid_from, nullif(max(closes), 'infinity') AS valid_to
FROM (SELECT *, (sum(is_new::INT) OVER (PARTITION BY source, target ORDER BY opens))::INT AS period_no FROM marked)
GROUP BY source, target, period_no

SELECT path, full_name, files, variants
FROM scanned_scripts
JOIN (SELECT full_name, count(*) AS files, count(DISTINCT tokens) AS variants FROM scanned_scripts GROUP BY ALL)
    USING (full_name)
WHERE files > 1

SELECT source, path, owner_team, full_name AS reader_table, $words AS words, $selects_all AS selects_all
FROM (SELECT DISTINCT source, path FROM edge_mentions WHERE source <> target) JOIN scanned_scripts USING (path)

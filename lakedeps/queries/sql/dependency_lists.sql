SELECT layer, name, path, query,
    list_filter(refs, lambda r: layer = 'bronze' AND r NOT IN ('to_date', 'sysdate')) || $lake_refs AS listed
FROM scanned_scripts

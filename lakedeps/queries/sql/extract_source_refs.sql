SELECT path, array_to_string(list_filter(refs, lambda r: r NOT IN ('to_date', 'sysdate')), ' ') AS refs
FROM scanned_scripts

SELECT path, array_to_string(refs, ' ') AS refs FROM scanned_scripts

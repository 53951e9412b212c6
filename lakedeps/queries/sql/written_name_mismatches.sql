SELECT path, full_name, written_name FROM scanned_scripts WHERE written_name IS DISTINCT FROM full_name

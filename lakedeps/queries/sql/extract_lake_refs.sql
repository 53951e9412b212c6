SELECT path, array_to_string($lake_refs, ' ') AS refs FROM scanned_scripts

SELECT path, layer, ref, rule FROM version_violations WHERE change_id IS NULL AND rule IS NOT NULL

SELECT path, v.layer, v.query, owner_team, change_id AS last_change_id
FROM script_versions v LEFT JOIN scripts USING (path) WHERE is_last AND op = 'put'

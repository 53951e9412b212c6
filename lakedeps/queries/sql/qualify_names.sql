SELECT path, layer, layer || '.' || $name AS name FROM scripts

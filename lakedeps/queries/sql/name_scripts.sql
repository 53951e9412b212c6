SELECT path, layer, $name AS name FROM scripts

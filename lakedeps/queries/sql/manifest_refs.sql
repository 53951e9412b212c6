SELECT path, array_to_string(listed, ' ') AS refs FROM dependency_lists

SELECT path, $clean_text AS clean_text,
    CASE WHEN query IS NOT NULL THEN array_to_string(s.tokens, ' ') END AS tokens, len(s.tokens)::INT AS token_count
FROM scanned_scripts s

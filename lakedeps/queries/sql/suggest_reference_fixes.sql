-- levenshtein() counts bytes, so the non-ASCII characters of each pair are first given one-byte stand-ins.
WITH pairs AS (
    SELECT ref, full_name, regexp_replace(ref || full_name, '[[:ascii:]]', '', 'g') AS wide
    FROM dangling_references JOIN script_tables ON levenshtein(ref, full_name) <= 8),
near AS (
    SELECT ref, full_name,
        levenshtein(translate(ref, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(full_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM pairs WHERE edits <= 2)
SELECT ref, first(full_name ORDER BY edits, full_name) AS suggestion, min(edits)::INT AS distance,
    count(full_name) AS candidates
FROM dangling_references LEFT JOIN near USING (ref) GROUP BY ref

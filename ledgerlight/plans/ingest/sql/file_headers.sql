-- uses: landed_lines
SELECT filename, snapshot, target, octet_length(line_bytes) = 0 AS is_empty, [lower(f) FOR f IN fields] AS header
FROM landed_lines
WHERE line_no = 1 AND target IS NOT NULL

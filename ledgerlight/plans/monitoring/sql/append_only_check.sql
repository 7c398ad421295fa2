-- uses: landed_lines, snapshot_steps
WITH files AS (
    SELECT filename, snapshot, count(*) FILTER (octet_length(line_bytes) > 0) AS n
    FROM landed_lines
    WHERE target IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT f.filename, o.n AS old_lines, f.n AS new_lines, (
        SELECT min(a.line_no)
        FROM landed_lines a JOIN landed_lines b USING (line_no, target)
        WHERE a.filename = f.filename AND b.filename = o.filename AND a.content != b.content AND least(f.n, o.n) > 0
    ) AS first_changed_line
    FROM files f
    JOIN snapshot_steps s ON s.snapshot = f.snapshot AND s.previous IS NOT NULL
    LEFT JOIN files o ON o.filename = 'data/' || s.previous || substr(f.filename, length('data/' || s.snapshot) + 1)
)
SELECT filename,
    CASE
        WHEN old_lines IS NULL THEN 'new'
        WHEN first_changed_line IS NOT NULL THEN 'rewritten'
        WHEN new_lines > old_lines THEN 'appended'
        WHEN new_lines < old_lines THEN 'truncated'
        ELSE 'unchanged'
    END AS verdict,
    old_lines, new_lines, first_changed_line
FROM compared

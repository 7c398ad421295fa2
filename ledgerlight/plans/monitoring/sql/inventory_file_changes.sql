-- uses: last_recorded
WITH steps AS (
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous FROM last_recorded GROUP BY snapshot
), paths AS (
    SELECT DISTINCT s.*, f.path
    FROM steps s JOIN last_recorded f ON f.snapshot IN (s.snapshot, s.previous)
    WHERE s.previous IS NOT NULL
)
SELECT p.snapshot, p.path, p.previous AS previous_snapshot,
    CASE
        WHEN o.pk IS NULL THEN 'new'
        WHEN n.pk IS NULL THEN 'missing'
        WHEN o.sha1_digest = n.sha1_digest THEN 'unchanged'
        ELSE 'changed'
    END AS change,
    n.num_lines - o.num_lines AS line_delta, n.num_bytes - o.num_bytes AS byte_delta
FROM paths p
LEFT JOIN last_recorded n ON n.snapshot = p.snapshot AND n.path = p.path
LEFT JOIN last_recorded o ON o.snapshot = p.previous AND o.path = p.path

-- uses: landed_lines, snapshot_steps
SELECT s.snapshot, target, sha1(content) AS line_sha1,
    count(*) FILTER (l.snapshot = s.previous) AS old_count, count(*) FILTER (l.snapshot = s.snapshot) AS new_count
FROM snapshot_steps s JOIN landed_lines l ON l.snapshot IN (s.snapshot, s.previous)
WHERE s.previous IS NOT NULL AND target IS NOT NULL AND line_no > 1
GROUP BY 1, 2, 3
HAVING old_count != new_count

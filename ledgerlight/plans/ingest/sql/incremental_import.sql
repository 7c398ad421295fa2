-- uses: loaded_records, snapshot_steps
WITH balance AS (
    SELECT s.snapshot, r.target, r.v,
        count(*) FILTER (r.snapshot = s.snapshot) AS now, count(*) FILTER (r.snapshot = s.previous) AS earlier
    FROM snapshot_steps s JOIN loaded_records r ON r.snapshot IN (s.snapshot, s.previous)
    GROUP BY ALL
)
SELECT snapshot, target,
    sum(greatest(now - earlier, 0))::BIGINT AS inserted,
    sum(greatest(earlier - now, 0))::BIGINT AS deleted,
    coalesce(sum(now), 0)::BIGINT AS rows_after
FROM (SELECT DISTINCT s.snapshot, h.target FROM snapshot_steps s JOIN file_headers h
    ON h.snapshot IN (s.snapshot, s.previous))
LEFT JOIN balance USING (snapshot, target)
GROUP BY ALL

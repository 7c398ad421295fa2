-- uses: judged_records
SELECT split_part(filename, '/', 2) AS snapshot, filename, target,
    CASE WHEN verdict = 'empty' THEN 'empty' WHEN importable THEN 'loaded' ELSE 'failed' END AS status,
    CASE status WHEN 'empty' THEN 0 WHEN 'failed' THEN 1 ELSE line_count END AS num_read,
    coalesce(rejected, 0) AS error_count,
    coalesce(loaded, 0) AS rows_loaded,
    coalesce(pairs, 0) AS knit_count
FROM header_check
JOIN (SELECT filename, count(*) AS line_count FROM dump_lines GROUP BY 1) USING (filename)
LEFT JOIN (
    SELECT filename, count(reason) AS rejected, count(*) - count(reason) AS loaded, count(*) FILTER (knit) AS pairs
    FROM judged_records
    GROUP BY 1
) USING (filename)

-- uses: last_recorded
SELECT filename,
    CASE WHEN n IS NULL THEN 'never' WHEN num_read = 0 AND num_lines > 0 THEN 'stopped' ELSE 'short' END AS state,
    coalesce(n, 0) AS attempts, num_lines, num_read, import_dt
FROM last_recorded
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY filename) AS n
    FROM file_imports
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY import_dt DESC, pk DESC) = 1
) USING (filename)
WHERE ends_with(filename, '_CD.TSV') AND (n IS NULL OR num_read < num_lines)

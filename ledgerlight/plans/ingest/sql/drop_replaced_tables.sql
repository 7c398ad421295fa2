-- uses: file_outcomes
SELECT target, snapshot, loaded AS rows_loaded,
    lead(snapshot) OVER (PARTITION BY target ORDER BY snapshot) AS dropped_after,
    if(dropped_after IS NULL, loaded, 0) AS stored_rows, audit_rows
FROM (SELECT target, snapshot, sum(rows_loaded) AS loaded, count(*) AS audit_rows FROM file_outcomes GROUP BY ALL)

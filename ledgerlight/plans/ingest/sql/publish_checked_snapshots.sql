-- uses: file_outcomes, snapshot_steps
WITH RECURSIVE totals AS (
    SELECT snapshot, target, sum(rows_loaded)::BIGINT AS loaded, sum(error_count)::BIGINT AS errors,
        bool_or(status = 'failed') AS any_failed
    FROM file_outcomes
    GROUP BY ALL
), days AS (
    SELECT DISTINCT NULL::TEXT AS snapshot, target, 0::BIGINT AS rows_loaded, 0::BIGINT AS error_count,
        NULL::TEXT AS verdict, NULL::TEXT AS served_snapshot, 0::BIGINT AS served_rows
    FROM totals
    UNION ALL
    SELECT steps.snapshot, days.target, coalesce(loaded, 0), coalesce(errors, 0),
        CASE
            WHEN loaded IS NULL THEN 'missing'
            WHEN any_failed THEN 'failed'
            WHEN errors * 5 > loaded + errors THEN 'errors'
            WHEN loaded * 10 < served_rows * 9 THEN 'shrunk'
            ELSE 'published'
        END AS outcome,
        if(outcome = 'published', steps.snapshot, served_snapshot),
        if(outcome = 'published', loaded, served_rows)
    FROM days
    JOIN snapshot_steps steps ON previous IS NOT DISTINCT FROM days.snapshot
    LEFT JOIN totals ON totals.snapshot = steps.snapshot AND totals.target = days.target
)
SELECT * FROM days WHERE snapshot >= (SELECT min(snapshot) FROM totals WHERE totals.target = days.target)

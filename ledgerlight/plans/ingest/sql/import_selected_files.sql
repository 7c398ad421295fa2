-- uses: file_outcomes
SELECT target, bool_or(reloaded) AS refreshed,
    coalesce(if(refreshed, sum(rows_loaded) FILTER (reloaded), sum(rows_loaded) FILTER (is_base)), 0)::BIGINT
        AS row_count,
    count(*) FILTER (is_base OR reloaded) AS audit_rows
FROM (
    SELECT *, snapshot = 'data_20221125' AS is_base,
        snapshot = 'data_20221126' AND regexp_matches(upper(target), 'RCPT|FILER') AS reloaded
    FROM file_outcomes
    WHERE snapshot IN ('data_20221125', 'data_20221126')
)
GROUP BY target

-- uses: file_outcomes
SELECT target, if(target < 'rcpt', 1, 2) AS finished_in_run, count(*) AS files,
    sum(num_read)::BIGINT AS num_read, sum(error_count)::BIGINT AS error_count,
    sum(rows_loaded)::BIGINT AS stored_rows, sum(error_count)::BIGINT AS stored_rejects
FROM file_outcomes
WHERE snapshot = 'data_20221125'
GROUP BY target

-- uses: file_outcomes
WITH errors AS (
    SELECT *, bool_and(declared_type LIKE 'varchar%') OVER (PARTITION BY filename, line_no) AS only_lengths
    FROM type_check_errors JOIN file_outcomes USING (filename)
    WHERE snapshot = 'data_20221126'
)
SELECT target, column_name, regexp_extract(declared_type, '\d+')::INT AS declared_length,
    max(length(field_value))::INT AS needed_length, count(*) AS too_long, count(*) FILTER (only_lengths) AS rescued,
    (loaded + saved)::BIGINT AS rows_after
FROM errors
JOIN (SELECT target, count(DISTINCT (filename, line_no)) FILTER (only_lengths) AS saved FROM errors GROUP BY 1)
    USING (target)
JOIN (SELECT target, sum(rows_loaded) AS loaded FROM file_outcomes WHERE snapshot = 'data_20221126' GROUP BY 1)
    USING (target)
WHERE declared_type LIKE 'varchar%'
GROUP BY ALL

WITH imports AS (
    SELECT *, replace(lower(regexp_extract(filename, '[^/]*$')), '_cd.tsv', '') AS target, num_read - 1 AS data_lines
    FROM file_imports
    WHERE num_read > 1
)
SELECT pk, target, import_dt, error_count / data_lines AS error_rate,
    sum(error_count) OVER earlier / sum(data_lines) OVER earlier AS baseline_rate,
    coalesce(
        error_count >= 10
            AND sum(data_lines) OVER earlier * error_count > sum(error_count) OVER earlier * data_lines * 3,
        false
    ) AS spike
FROM imports
WINDOW earlier AS (PARTITION BY target ORDER BY import_dt, pk ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)

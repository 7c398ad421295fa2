-- uses: loaded_records
WITH loaded AS (SELECT filename, line_no, target FROM loaded_records WHERE snapshot = 'data_20221126'),
filled AS (
    SELECT target, column_name, count(*) AS n, count(*) - count(value_text) AS lost, count(DISTINCT value_text)
        AS variety
    FROM typed_fields JOIN loaded USING (filename, line_no, target)
    GROUP BY ALL
)
SELECT target, column_name, row_count, row_count - coalesce(n, 0) AS empty_count,
    coalesce(lost, 0) AS lost_count, coalesce(variety, 0) AS distinct_count
FROM (SELECT target, count(*) AS row_count FROM loaded GROUP BY 1)
JOIN (SELECT table_name AS target, column_name FROM catalog_columns) USING (target)
LEFT JOIN filled USING (target, column_name)

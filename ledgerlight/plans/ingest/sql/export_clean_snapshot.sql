-- uses: loaded_records
SELECT target, filename AS source_file, line_no AS source_line,
    list(v[column_name] || if(declared_type = 'datetime', ' 00:00:00', '') ORDER BY position) AS cell_values
FROM loaded_records JOIN catalog_columns ON table_name = target
WHERE snapshot = 'data_20221126'
GROUP BY ALL

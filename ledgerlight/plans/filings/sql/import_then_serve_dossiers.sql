-- uses: loaded_records
WITH keyed AS (
    SELECT *, v[key_column] AS key_value
    FROM (SELECT *, unnest(['filing_id', 'filer_id']) AS key_column FROM loaded_records WHERE snapshot = 'data_20221126')
), requests AS (
    SELECT DISTINCT key_column, key_value FROM keyed WHERE target = 'filer_filings' AND v['filing_date'] = '2022-10-31'
), cells AS (
    SELECT key_column, key_value, table_name, filename, line_no, position, column_name,
        v[column_name] || if(declared_type = 'datetime', ' 00:00:00', '') AS cell_value,
        if(data_type IN ('int', 'decimal(12,2)'), try_cast(v[column_name] AS DECIMAL(14, 2)), 0) AS number
    FROM keyed JOIN requests USING (key_column, key_value) JOIN catalog_columns ON table_name = target
), numbered AS (
    SELECT key_column, filename, line_no,
        row_number() OVER (PARTITION BY key_column, key_value, table_name ORDER BY typed) AS row_no
    FROM (
        SELECT key_column, key_value, table_name, filename, line_no,
            list((cell_value IS NOT NULL, number, cell_value) ORDER BY position) AS typed
        FROM cells
        GROUP BY ALL
    )
)
SELECT key_column, key_value, table_name, row_no, position, column_name, cell_value
FROM cells JOIN numbered USING (key_column, filename, line_no)

WITH keys AS (
    SELECT table_name, COLUMNS('^(filing_id|amend_id|line_item|filer_id|rec_type|form_type|form_id|filing_date)$')::TEXT
    FROM (
        SELECT 'rcpt' AS table_name, * FROM rcpt
        UNION ALL BY NAME SELECT 'expn' AS table_name, * FROM expn
        UNION ALL BY NAME SELECT 'smry' AS table_name, * FROM smry
        UNION ALL BY NAME SELECT 'text_memo' AS table_name, * FROM text_memo
        UNION ALL BY NAME SELECT 'filer_filings' AS table_name, * FROM filer_filings
        UNION ALL BY NAME SELECT 'filername' AS table_name, * FROM filername
    )
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM keys UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE CASE table_name
    WHEN 'filername' THEN column_name = 'filer_id'
    WHEN 'filer_filings' THEN column_name IN ('filing_id', 'filer_id', 'form_id', 'filing_date')
    ELSE column_name IN ('filing_id', 'amend_id', 'line_item', 'rec_type', 'form_type')
END
GROUP BY ALL

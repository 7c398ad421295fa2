SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
    count(id) FILTER (found IS NOT TRUE) AS orphan_rows, count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (
    SELECT table_name, 'filing_id' AS column_name, filing_id::TEXT AS id,
        filing_id IN (SELECT filing_id FROM filer_filings) AS found
    FROM (
        SELECT 'rcpt' AS table_name, filing_id FROM rcpt
        UNION ALL SELECT 'expn', filing_id FROM expn
        UNION ALL SELECT 'smry', filing_id FROM smry
        UNION ALL SELECT 'text_memo', filing_id FROM text_memo
    )
    UNION ALL
    SELECT 'filer_filings', 'filer_id', filer_id, filer_id IN (SELECT filer_id FROM filername) FROM filer_filings
    UNION ALL
    SELECT 'filer_filings', 'period_id', period_id::TEXT, period_id IN (SELECT period_id FROM filing_period)
        FROM filer_filings
    UNION ALL
    SELECT 'filer_filings', 'form_id', form_id, form_id IN (SELECT form_type FROM form_type_names) FROM filer_filings
)
GROUP BY ALL

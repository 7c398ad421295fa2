SELECT filing_id, coalesce(max(amendment), 0) AS amend_id,
    'https://filings.example/pdf?filingid=' || filing_id || '&amendid=' || amend_id AS link,
    string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names, count(*) AS row_count
FROM (
    SELECT 'rcpt' AS table_name, filing_id, amend_id AS amendment FROM rcpt
    UNION ALL SELECT 'expn', filing_id, amend_id FROM expn
    UNION ALL SELECT 'smry', filing_id, amend_id FROM smry
    UNION ALL SELECT 'text_memo', filing_id, amend_id FROM text_memo
    UNION ALL SELECT 'filer_filings', filing_id, NULL FROM filer_filings
)
WHERE filing_id IS NOT NULL
GROUP BY filing_id

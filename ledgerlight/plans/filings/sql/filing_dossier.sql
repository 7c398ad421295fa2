-- uses: document_links
WITH requested AS (SELECT filing_id FROM filer_filings WHERE filing_date = DATE '2022-10-31'),
sorted AS (
    SELECT 'filer_filings' AS table_name, filing_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM filer_filings SEMI JOIN requested USING (filing_id) ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'rcpt' AS table_name, filing_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM rcpt SEMI JOIN requested USING (filing_id) ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'expn' AS table_name, filing_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM expn SEMI JOIN requested USING (filing_id) ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'smry' AS table_name, filing_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM smry SEMI JOIN requested USING (filing_id) ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'text_memo' AS table_name, filing_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM text_memo SEMI JOIN requested USING (filing_id) ORDER BY ALL NULLS FIRST)
)
SELECT filing_id, table_name, row_no, unnest(range(len(names)))::INT AS position, unnest(names) AS column_name,
    unnest(cells) AS cell_value, amend_id AS link_amend_id
FROM (SELECT *, row_number() OVER (PARTITION BY filing_id, table_name ORDER BY place) AS row_no FROM sorted)
JOIN document_links USING (filing_id)

WITH requested AS (SELECT filer_id FROM filer_filings WHERE filing_date = DATE '2022-10-31'),
sorted AS (
    SELECT 'filer_filings' AS table_name, filer_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM filer_filings SEMI JOIN requested USING (filer_id) ORDER BY ALL NULLS FIRST)
    UNION ALL
    SELECT 'filername' AS table_name, filer_id, row_number() OVER () AS place,
        [unpack(alias(COLUMNS(*)))] AS names, [unpack(COLUMNS(*)::TEXT)] AS cells
    FROM (SELECT * FROM filername SEMI JOIN requested USING (filer_id) ORDER BY ALL NULLS FIRST)
)
SELECT filer_id, table_name, position, column_name, count(*) AS row_count, list(cell ORDER BY place) AS cell_values
FROM (SELECT *, unnest(range(len(names)))::INT AS position, unnest(names) AS column_name, unnest(cells) AS cell
    FROM sorted)
GROUP BY ALL

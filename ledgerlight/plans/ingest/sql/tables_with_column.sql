-- uses: catalog_columns
SELECT column_name, table_name, declared_type,
    (row_number() OVER (PARTITION BY column_name ORDER BY table_name))::INT AS table_rank
FROM catalog_columns
WHERE column_name IN (
    'filing_id', 'amend_id', 'line_item', 'filer_id', 'rec_type', 'form_type', 'form_id', 'filing_date', 'memo_refno'
)

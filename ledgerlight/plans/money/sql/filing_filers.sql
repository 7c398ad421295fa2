SELECT DISTINCT filing_id, filer_id FROM filer_filings WHERE filing_id IS NOT NULL AND filer_id IS NOT NULL

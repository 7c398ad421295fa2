-- uses: described_filings
SELECT * EXCLUDE (filing_date, place), filing_date,
    count(DISTINCT filing_sequence) OVER (PARTITION BY filer_id, filing_id) AS versions
FROM described_filings
WHERE filer_id IS NOT NULL AND filing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filer_id, filing_id ORDER BY filing_sequence DESC, filing_date DESC, place) = 1

-- uses: described_filings
SELECT * EXCLUDE (filing_date, place)
FROM described_filings
WHERE filing_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    AND form_id = 'F460' AND form_id IN (SELECT form_type FROM form_type_names)
QUALIFY place = min(place) OVER (PARTITION BY filer_id)

-- uses: described_filings
SELECT * EXCLUDE (place)
FROM described_filings
WHERE filing_date IS NOT NULL AND form_id IN (SELECT form_type FROM form_type_names)
QUALIFY place = min(place) OVER (PARTITION BY filing_date, form_id, filer_id)

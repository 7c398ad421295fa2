-- uses: described_filings
SELECT * EXCLUDE (filing_date, place), row_number() OVER (ORDER BY filing_id, filer_id) AS position
FROM (
    SELECT * FROM described_filings
    WHERE filing_date = DATE '2022-08-01'
    QUALIFY place = min(place) OVER (PARTITION BY filer_id)
)

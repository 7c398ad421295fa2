-- uses: filing_amount_totals
WITH candidates AS (
    SELECT form_id, filing_id, year(min(filing_date))::INT AS filing_year, coalesce(max(amounts_sum), 0) AS amounts_sum
    FROM filer_filings LEFT JOIN filing_amount_totals USING (filing_id)
    WHERE filing_id IS NOT NULL AND form_id IS NOT NULL AND filing_date < DATE '2030-01-01'
    GROUP BY ALL
)
SELECT form_id, filing_year,
    (row_number() OVER (PARTITION BY form_id, filing_year ORDER BY amounts_sum DESC, filing_id))::INT AS position,
    filing_id, amounts_sum
FROM candidates
QUALIFY position <= 10

-- uses: named_gifts, filing_filers
SELECT filer_id, (row_number() OVER (PARTITION BY filer_id ORDER BY total DESC, naml, namf, zip5))::INT AS position,
    naml, namf, zip5, total, receipts
FROM (
    SELECT filer_id, naml, namf, zip5, sum(coalesce(amount, 0))::DECIMAL(22, 2) AS total, count(*) AS receipts
    FROM named_gifts JOIN filing_filers USING (filing_id)
    GROUP BY ALL
)
QUALIFY position <= 10

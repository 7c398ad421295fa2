-- uses: named_gifts, filing_filers
SELECT filer_id, count(*) AS receipts, count(DISTINCT (naml, namf, zip5)) AS contributors
FROM named_gifts JOIN filing_filers USING (filing_id)
GROUP BY filer_id

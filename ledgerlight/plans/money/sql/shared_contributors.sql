-- uses: named_gifts, filing_filers
WITH gave AS (
    SELECT *, count(*) OVER (PARTITION BY filer_id) AS n
    FROM (SELECT DISTINCT filer_id, naml, namf, zip5 FROM named_gifts JOIN filing_filers USING (filing_id))
)
SELECT a.filer_id AS filer_a, b.filer_id AS filer_b, count(*) AS shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM gave a JOIN gave b USING (naml, namf, zip5)
WHERE a.filer_id < b.filer_id
GROUP BY a.filer_id, b.filer_id, a.n, b.n
HAVING count(*) >= 5

-- Two pages of the overview: the latest, and the one that starts on 2022-10-20.
WITH bounds AS (
    SELECT 'latest' AS page, min(filing_date) AS lo, max(filing_date) AS hi
    FROM (SELECT DISTINCT filing_date FROM filer_filings WHERE filing_date < DATE '2030-01-01' ORDER BY 1 DESC LIMIT 20)
    UNION ALL
    SELECT 'range', min(filing_date), max(filing_date)
    FROM filer_filings
    WHERE filing_date BETWEEN DATE '2022-10-20' AND DATE '2022-10-20' + 20
), shown AS (
    SELECT * FROM bounds JOIN filer_filings ON filing_date >= lo AND filing_date < hi
)
SELECT page, filing_date, forms.form_id,
    CASE left(forms.form_id, 2) WHEN 'F4' THEN 'campaign' WHEN 'F6' THEN 'lobbyist' ELSE 'others' END AS category,
    count(*) FILTER (shown.form_id IS NOT DISTINCT FROM forms.form_id) AS filings, count(*) AS day_total,
    lo - 20 AS prev_start, lo AS prev_end, hi AS next_start, hi + 20 AS next_end
FROM shown JOIN (SELECT DISTINCT page, form_id FROM shown) forms USING (page)
GROUP BY ALL

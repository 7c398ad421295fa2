SELECT filing_date, count(*) AS filings,
    count(*) FILTER (form_id LIKE 'F4%') AS campaign, count(*) FILTER (form_id LIKE 'F6%') AS lobbyist,
    filings - campaign - lobbyist AS "others", (row_number() OVER (ORDER BY filing_date DESC))::INT AS recency
FROM filer_filings
WHERE filing_date < DATE '2030-01-01'
GROUP BY filing_date

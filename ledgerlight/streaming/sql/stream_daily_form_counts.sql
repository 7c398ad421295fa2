SELECT filing_date, form_id,
    CASE left(form_id, 2) WHEN 'F4' THEN 'campaign' WHEN 'F6' THEN 'lobbyist' ELSE 'others' END AS category,
    form_name, count(*) AS filings
FROM filer_filings LEFT JOIN form_type_names ON form_type = form_id
WHERE filing_date < DATE '2030-01-01'
GROUP BY ALL

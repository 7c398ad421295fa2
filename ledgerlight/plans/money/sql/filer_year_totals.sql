-- uses: current_rcpt, current_expn, filing_filers, latest_filer_names
SELECT filer_id, calendar_year, coalesce(full_name, '') AS full_name,
    count(gained) AS receipts, count(lost) AS payments,
    coalesce(sum(gained), 0)::DECIMAL(22, 2) AS raised, coalesce(sum(lost), 0)::DECIMAL(22, 2) AS spent,
    (raised - spent)::DECIMAL(22, 2) AS net
FROM (
    SELECT filing_id, year(rcpt_date)::INT AS calendar_year, coalesce(amount, 0) AS gained, NULL AS lost
        FROM current_rcpt
    UNION ALL SELECT filing_id, year(expn_date)::INT, NULL, coalesce(amount, 0) FROM current_expn
)
JOIN filing_filers USING (filing_id)
LEFT JOIN latest_filer_names USING (filer_id)
GROUP BY 1, 2, 3

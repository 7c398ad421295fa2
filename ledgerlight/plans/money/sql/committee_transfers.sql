-- uses: current_rcpt, filing_filers
SELECT trim(cmte_id, ' ') AS payer_id, filer_id AS payee_id, count(*) AS payments,
    sum(coalesce(amount, 0))::DECIMAL(22, 2) AS total, min(rcpt_date) AS first_date, max(rcpt_date) AS last_date
FROM current_rcpt JOIN filing_filers USING (filing_id)
WHERE trim(cmte_id, ' ') IN (SELECT filer_id FROM filer_filings) AND trim(cmte_id, ' ') != filer_id
GROUP BY ALL

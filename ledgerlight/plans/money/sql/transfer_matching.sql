-- uses: current_rcpt, current_expn, filing_filers
WITH paid AS (
    SELECT DISTINCT filer_id AS payer_id, trim(cmte_id, ' ') AS payee_id, expn_date, amount
    FROM current_expn JOIN filing_filers USING (filing_id)
    WHERE trim(cmte_id, ' ') != '' AND amount IS NOT NULL AND expn_date IS NOT NULL
), received AS (
    SELECT trim(cmte_id, ' ') AS payer_id, filer_id AS payee_id, rcpt_date, amount
    FROM current_rcpt JOIN filing_filers USING (filing_id)
    WHERE trim(cmte_id, ' ') != ''
)
SELECT p.*, rcpt_date, rcpt_date IS NOT NULL AS matched
FROM paid p
LEFT JOIN received r
    ON r.payer_id = p.payer_id AND r.payee_id = p.payee_id AND r.amount = p.amount AND abs(rcpt_date - expn_date) <= 30
QUALIFY row_number() OVER (
    PARTITION BY p.payer_id, p.payee_id, expn_date, p.amount ORDER BY abs(rcpt_date - expn_date), rcpt_date
) = 1

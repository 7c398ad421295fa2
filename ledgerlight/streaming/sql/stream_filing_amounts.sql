-- uses: current_rcpt
SELECT filing_id, max(amend_id) AS max_amend_id, count(*) AS receipts, sum(amount)::DECIMAL(22, 2) AS total
FROM current_rcpt
GROUP BY filing_id

-- uses: current_rcpt
SELECT year(rcpt_date) AS receipt_year, entity_cd, list(amount ORDER BY amount) AS amounts
FROM current_rcpt
WHERE amount > 0
GROUP BY ALL

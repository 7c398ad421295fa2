SELECT table_name, filing_id, amend_id, line_item, count(*) AS row_count, count(DISTINCT whole) AS variants,
    if(variants = 1, 'copy', 'conflict') AS kind, sum(amount)::DECIMAL(22, 2) AS amount_sum
FROM (
    SELECT 'rcpt' AS table_name, filing_id, amend_id, line_item, amount, to_json(rcpt)::TEXT AS whole FROM rcpt
    UNION ALL SELECT 'expn', filing_id, amend_id, line_item, amount, to_json(expn)::TEXT FROM expn
)
WHERE filing_id IS NOT NULL AND amend_id IS NOT NULL AND line_item IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1

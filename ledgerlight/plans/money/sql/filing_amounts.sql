-- uses: current_rcpt, current_expn, current_smry
SELECT filing_id, table_name, column_name, sum(cell)::DECIMAL(22, 2) AS amount,
    if(sum(cell) < 0, '$-', '$') || format('{:,}', trunc(abs(sum(cell)))::BIGINT) || right(sum(cell)::TEXT, 3)
        AS amount_text
FROM (
    SELECT filing_id, 'expn' AS table_name, 'amount' AS column_name, amount AS cell FROM current_expn
    UNION ALL SELECT filing_id, 'rcpt', 'amount', amount FROM current_rcpt
    UNION ALL SELECT filing_id, 'smry', 'amount_a', amount_a FROM current_smry
    UNION ALL SELECT filing_id, 'smry', 'amount_b', amount_b FROM current_smry
    UNION ALL SELECT filing_id, 'smry', 'amount_c', amount_c FROM current_smry
)
GROUP BY 1, 2, 3
HAVING sum(cell) != 0

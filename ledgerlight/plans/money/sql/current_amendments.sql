-- uses: current_rcpt, current_expn, current_smry
WITH every_row AS (
    SELECT 'rcpt' AS table_name, filing_id, amend_id FROM rcpt
    UNION ALL SELECT 'expn', filing_id, amend_id FROM expn
    UNION ALL SELECT 'smry', filing_id, amend_id FROM smry
), kept AS (
    SELECT 'rcpt' AS table_name, filing_id, count(*) AS n FROM current_rcpt GROUP BY filing_id
    UNION ALL SELECT 'expn', filing_id, count(*) FROM current_expn GROUP BY filing_id
    UNION ALL SELECT 'smry', filing_id, count(*) FROM current_smry GROUP BY filing_id
)
SELECT table_name, filing_id, max(amend_id) AS max_amend_id, n AS current_rows, count(*) - n AS superseded_rows
FROM every_row JOIN kept USING (table_name, filing_id)
GROUP BY table_name, filing_id, n

-- uses: current_rcpt, current_expn, current_smry
WITH summaries AS (
    SELECT filing_id, form_type AS schedule, sum(coalesce(amount_a, 0))::DECIMAL(22, 2) AS declared
    FROM current_smry
    WHERE form_type IN ('A', 'E') AND line_item = '1'
    GROUP BY ALL
), details AS (
    SELECT filing_id, form_type AS schedule, sum(coalesce(amount, 0))::DECIMAL(22, 2) AS itemised
    FROM (
        SELECT filing_id, form_type, amount FROM current_rcpt WHERE form_type = 'A' AND memo_code IS NULL
        UNION ALL SELECT filing_id, form_type, amount FROM current_expn WHERE form_type = 'E' AND memo_code IS NULL
    )
    GROUP BY ALL
)
SELECT filing_id, schedule, declared, itemised,
    (coalesce(declared, 0) - coalesce(itemised, 0))::DECIMAL(22, 2) AS difference,
    CASE
        WHEN difference = 0 THEN 'match'
        WHEN declared IS NULL THEN 'no_summary'
        WHEN itemised IS NULL THEN 'no_lines'
        ELSE 'mismatch'
    END AS status
FROM summaries FULL JOIN details USING (filing_id, schedule)

-- uses: current_expn
WITH RECURSIVE transactions AS (
    SELECT filing_id, tran_id, min(bakref_tid) AS parent FROM current_expn WHERE tran_id IS NOT NULL GROUP BY ALL
), descent AS (
    -- Walk down from where chains end; what is never reached lies on or below a loop.
    SELECT filing_id, tran_id, if(parent IS NULL, 'rooted', 'dangling') AS outcome,
        if(parent IS NULL, tran_id, NULL) AS root_tran_id, if(parent IS NULL, 0, NULL) AS depth
    FROM transactions t
    WHERE NOT EXISTS (SELECT 1 FROM transactions p WHERE p.filing_id = t.filing_id AND p.tran_id = t.parent)
    UNION ALL
    SELECT t.filing_id, t.tran_id, outcome, root_tran_id, depth + 1
    FROM descent d JOIN transactions t ON t.filing_id = d.filing_id AND t.parent = d.tran_id
)
SELECT filing_id, tran_id, coalesce(outcome, 'loop') AS outcome, root_tran_id, depth
FROM transactions LEFT JOIN descent USING (filing_id, tran_id)
WHERE parent IS NOT NULL

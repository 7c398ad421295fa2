WITH sides AS (
    SELECT filing_id, amend_id, ref_no, problem, count(*) AS row_count
    FROM (
        SELECT filing_id, amend_id, memo_refno AS ref_no, 'no_memo' AS problem FROM rcpt
        UNION ALL SELECT filing_id, amend_id, memo_refno, 'no_memo' FROM expn
        UNION ALL SELECT filing_id, amend_id, ref_no, 'not_cited' FROM text_memo
    )
    WHERE filing_id IS NOT NULL AND ref_no IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, count(b.ref_no) > 0 AS near_match
FROM sides a
LEFT JOIN sides b ON b.filing_id = a.filing_id AND b.amend_id IS NOT DISTINCT FROM a.amend_id AND b.problem != a.problem
    AND lower(trim(b.ref_no, ' ')) = lower(trim(a.ref_no, ' '))
GROUP BY ALL
HAVING count(*) FILTER (b.ref_no = a.ref_no) = 0

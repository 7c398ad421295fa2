WITH cited AS (
    SELECT ref_no FROM (SELECT memo_refno AS ref_no FROM rcpt UNION SELECT memo_refno FROM expn)
        WHERE ref_no IS NOT NULL
)
SELECT (SELECT count(ref_no) FROM text_memo ANTI JOIN cited USING (ref_no)) AS missing, (SELECT count(*)
    FROM cited) AS target

-- uses: current_rcpt
WITH memos AS (
    SELECT filing_id, amend_id, ref_no, count(*) AS n, string_agg(text4000, ' ' ORDER BY line_item, text4000)
        AS memo_text
    FROM (SELECT DISTINCT filing_id, amend_id, ref_no, line_item, text4000 FROM text_memo WHERE text4000 IS NOT NULL)
    GROUP BY ALL
)
SELECT r.filing_id, r.amend_id, line_item, memo_refno, amount, coalesce(n, 0) AS memo_rows, memo_text
FROM current_rcpt r
LEFT JOIN memos m ON m.filing_id = r.filing_id AND m.amend_id IS NOT DISTINCT FROM r.amend_id AND ref_no = memo_refno
WHERE memo_refno IS NOT NULL

SELECT filing_id, amend_id, ref_no, r.line_item AS receipt_line, amount, m.line_item AS memo_line, text4000
FROM rcpt r JOIN text_memo m USING (filing_id, amend_id)
WHERE memo_refno = ref_no

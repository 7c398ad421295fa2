-- uses: file_headers, knit_broken_records, repair_extra_field, repair_trailing_blanks
-- The records of data files after all repairs but that of surnames.
SELECT l.filename, l.line_no, h.header, k.line_no IS NOT NULL AS knit,
    coalesce(string_split(coalesce(k.record_text, e.record_text, t.record_text), chr(9)), l.fields) AS fields
FROM landed_lines l
JOIN file_headers h USING (filename)
LEFT JOIN knit_broken_records k USING (filename, line_no)
LEFT JOIN repair_extra_field e USING (filename, line_no)
LEFT JOIN repair_trailing_blanks t USING (filename, line_no)
ANTI JOIN knit_broken_records used ON used.filename = l.filename AND used.line_no + 1 = l.line_no
WHERE l.line_no > 1

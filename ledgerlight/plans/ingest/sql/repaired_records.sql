-- uses: repair_blank_surname, header_check
-- The records of importable files after all repairs.
SELECT filename, line_no, target, split_part(filename, '/', 2) AS snapshot, header, knit,
    coalesce(string_split(record_text, chr(9)), fields) AS fields
FROM trimmed_records
JOIN header_check USING (filename)
LEFT JOIN repair_blank_surname USING (filename, line_no)
WHERE importable

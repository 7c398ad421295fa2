-- uses: landed_lines
SELECT filename, line_no, 'pattern' AS rule, array_to_string(fields[:7] || fields[9:], chr(9)) AS record_text
FROM landed_lines
WHERE line_no > 1 AND base_name = 'CVR2_REGISTRATION_CD.TSV' AND len(fields) = 13
    AND fields[8] = '' AND regexp_full_match(fields[9], '[CLE]?[0-9]+')
UNION ALL
SELECT filename, line_no, 'listed', array_to_string(fields[:38] || fields[40:], chr(9))
FROM landed_lines
WHERE line_no > 1 AND base_name = 'CVR_REGISTRATION_CD.TSV' AND len(fields) = 72
    AND fields[1] IN ('1719434', '2329423') AND fields[2] = '0'

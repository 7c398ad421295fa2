-- uses: landed_lines
WITH qualifying AS (
    SELECT filename, line_no, fields, if(base_name = 'RCPT_CD.TSV', 63, 86) AS width,
        length(regexp_extract(array_to_string(fields, chr(9)), '\t*$')) AS blanks
    FROM landed_lines
    WHERE line_no > 1 AND CASE base_name
        WHEN 'RCPT_CD.TSV' THEN
            regexp_full_match(concat_ws(chr(9), fields[1], fields[6], fields[21], fields[22]), '[0-9]+(\t[0-9]+){3}')
        WHEN 'CVR_CAMPAIGN_DISCLOSURE_CD.TSV' THEN list_has_all(['Y', 'N'], fields[38:41])
    END
)
SELECT filename, line_no, least(blanks, len(fields) - width)::INT AS removed, len(fields) - removed = width AS fits,
    array_to_string(fields[:len(fields) - removed], chr(9)) AS record_text
FROM qualifying
WHERE removed > 0

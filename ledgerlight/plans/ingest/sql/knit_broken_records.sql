-- uses: landed_lines
WITH possible AS (
    SELECT a.filename, a.line_no,
        CASE WHEN len(a.fields) = 9 THEN b.fields || a.fields[2:] ELSE a.fields || b.fields[2:] END AS fields,
        a.line_no - row_number() OVER (PARTITION BY a.filename ORDER BY a.line_no) AS overlap
    FROM landed_lines a JOIN landed_lines b ON b.filename = a.filename AND b.line_no = a.line_no + 1
    WHERE a.line_no > 1 AND a.base_name || ' ' || len(a.fields) || ' ' || len(b.fields)
        IN ('FILERNAME_CD.TSV 6 12', 'NAMES_CD.TSV 2 9', 'NAMES_CD.TSV 9 2')
)
SELECT filename, line_no, array_to_string(fields, chr(9)) AS record_text
FROM possible
QUALIFY row_number() OVER (PARTITION BY filename, overlap ORDER BY line_no) % 2 = 1

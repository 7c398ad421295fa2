-- uses: file_headers
SELECT filename, len(fields)::INT AS field_count, len(header)::INT AS header_count,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM landed_lines JOIN file_headers USING (filename)
WHERE line_no > 1
GROUP BY ALL

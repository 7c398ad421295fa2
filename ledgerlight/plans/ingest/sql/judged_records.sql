-- uses: type_check_errors
SELECT *,
    CASE
        WHEN fields IS NULL THEN 'encoding'
        WHEN len(fields) != len(header) THEN 'width'
        WHEN failed_fields > 0 THEN 'type'
    END AS reason
FROM repaired_records
LEFT JOIN (SELECT filename, line_no, count(*)::INT AS failed_fields FROM type_check_errors GROUP BY ALL)
    USING (filename, line_no)

-- uses: judged_records
SELECT filename, line_no, reason, len(fields)::INT AS field_count, failed_fields,
    array_to_string(fields, chr(9)) AS record_text
FROM judged_records
WHERE reason IS NOT NULL

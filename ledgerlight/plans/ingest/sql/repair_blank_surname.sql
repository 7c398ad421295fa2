-- uses: trimmed_records
WITH RECURSIVE visit AS (
    SELECT filename, line_no, header, len(fields) AS original, 1::BIGINT AS place, fields
    FROM trimmed_records
    WHERE len(fields) > len(header)
    UNION ALL
    SELECT filename, line_no, header, original, place + 1,
        CASE
            WHEN ends_with(header[place], '_naml') AND gap <= len(fields) - len(header)
            THEN fields[:place - 1] || fields[place + gap:]
            ELSE fields
        END
    FROM (SELECT *, length(regexp_extract(array_to_string(fields[place:], chr(9)), '^(\t*)[^\t]', 1)) AS gap FROM visit)
    WHERE place <= len(header)
)
SELECT filename, line_no, (original - len(fields))::INT AS removed, len(fields) = len(header) AS fits,
    array_to_string(fields, chr(9)) AS record_text
FROM visit
WHERE place > len(header) AND len(fields) < original

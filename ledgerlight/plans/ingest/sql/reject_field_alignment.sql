-- uses: judged_records
SELECT filename, line_no, position::INT AS position,
    coalesce(header[position + 1], 'MISSING') AS column_name,
    coalesce(fields[position + 1], 'MISSING') AS field_value,
    CASE WHEN position >= len(header) THEN 'record_only' WHEN position >= len(fields)
        THEN 'header_only' ELSE 'both' END AS side
FROM (
    SELECT *, unnest(range(greatest(len(header), len(fields)))) AS position
    FROM judged_records
    WHERE reason IN ('width', 'type')
)

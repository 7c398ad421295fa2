-- uses: judged_records
-- The records that load, each with a map from column name to the text of its non-null value.
SELECT filename, line_no, snapshot, target, knit, v
FROM judged_records
LEFT JOIN (
    SELECT filename, line_no, map_from_entries(list((column_name, value_text) ORDER BY column_name)) AS v
    FROM typed_fields
    WHERE value_text IS NOT NULL
    GROUP BY ALL
) USING (filename, line_no)
WHERE reason IS NULL

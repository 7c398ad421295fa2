-- uses: file_headers, catalog_columns
WITH judged AS (
    SELECT filename, target,
        [n FOR n IN header IF NOT list_contains(expected, n)] AS strange,
        [n FOR n IN expected IF NOT list_contains(header, n)] AS absent,
        CASE
            WHEN is_empty THEN 'empty'
            WHEN header IS NULL THEN 'undecodable'
            WHEN expected IS NULL THEN 'unknown_table'
            WHEN NOT list_has_all(expected, header) THEN 'unknown_column'
            WHEN list_unique(header) < len(header) THEN 'repeated_column'
            WHEN NOT list_has_all(header, expected) THEN 'missing_column'
            WHEN header != expected THEN 'reordered'
            ELSE 'ok'
        END AS verdict
    FROM file_headers
    LEFT JOIN (
        SELECT table_name AS target, list(column_name ORDER BY position) AS expected FROM catalog_columns GROUP BY 1
    ) USING (target)
)
SELECT filename, target, verdict,
    if(verdict IN ('empty', 'undecodable', 'unknown_table'), NULL, coalesce(array_to_string(strange, ','), ''))
        AS unknown_columns,
    if(verdict IN ('empty', 'undecodable', 'unknown_table'), NULL, coalesce(array_to_string(absent, ','), ''))
        AS missing_columns,
    verdict IN ('missing_column', 'reordered', 'ok') AS importable
FROM judged

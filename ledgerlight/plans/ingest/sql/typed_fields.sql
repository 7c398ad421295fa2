-- uses: repaired_records
-- The filled fields of the records that have their header's width, with the values they give.
WITH cells AS (
    SELECT filename, line_no, snapshot, target, unnest(header) AS column_name, unnest(fields) AS field
    FROM repaired_records
    WHERE len(fields) = len(header)
), rewritten AS (
    SELECT cells.*, declared_type, data_type, max_length,
        CASE
            WHEN declared_type LIKE 'date%' AND regexp_matches(field, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN left(split_part(field, '/', 3), 4)
                || '-' || lpad(split_part(field, '/', 1), 2, '0') || '-' || lpad(split_part(field, '/', 2), 2, '0')
            ELSE field
        END AS normalised
    FROM cells JOIN catalog_columns c ON c.table_name = cells.target AND c.column_name = cells.column_name
    WHERE field != ''
), stripped AS (
    SELECT *, regexp_replace(normalised, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS tested FROM rewritten
)
SELECT *,
    CASE
        WHEN data_type = 'string' THEN field
        WHEN data_type = 'int' AND regexp_full_match(tested, '[+-]?[0-9]+') THEN try_cast(tested AS INT)::TEXT
        WHEN data_type = 'decimal(12,2)' AND regexp_full_match(tested, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(try_cast(tested AS DECIMAL(38, 2))::TEXT AS DECIMAL(12, 2))::TEXT
        WHEN declared_type LIKE 'date%' AND regexp_full_match(tested, '\d{4}-\d\d-\d\d') AND tested >= '0001'
            THEN try_cast(tested AS DATE)::TEXT
    END AS value_text
FROM stripped

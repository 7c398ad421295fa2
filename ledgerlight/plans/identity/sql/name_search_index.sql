WITH cells AS (
    UNPIVOT (
        SELECT 'rcpt' AS table_name, filing_id::TEXT AS key_value, row_number() OVER () AS id, COLUMNS('nam[lf]$')
        FROM rcpt
        UNION ALL BY NAME
        SELECT 'expn' AS table_name, filing_id::TEXT AS key_value, row_number() OVER () AS id, COLUMNS('nam[lf]$')
        FROM expn
        UNION ALL BY NAME
        SELECT 'filername' AS table_name, filer_id AS key_value, row_number() OVER () AS id, naml, namf FROM filername
    ) ON COLUMNS('nam[lf]$') INTO NAME field VALUE text
), names AS (
    SELECT table_name, key_value, id, left(field, -1) || 'l' AS column_name,
        flatten(list(regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+') ORDER BY field)) AS words
    FROM cells
    WHERE key_value IS NOT NULL
    GROUP BY ALL
)
SELECT word, array_to_string(words, ' ') AS name, table_name, column_name, key_value, count(*) AS mentions
FROM (SELECT *, unnest(list_distinct(words)) AS word FROM names)
GROUP BY ALL

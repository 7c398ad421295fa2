WITH lines AS (SELECT line_no, trim(line_text, ' ') AS text FROM catalog_lines WHERE trim(line_text, ' ') != ''),
declared AS (
    SELECT
        (SELECT arg_max(t.text, t.line_no) FROM lines t
            WHERE t.line_no < c.line_no AND t.text NOT LIKE '% %') AS table_name,
        line_no,
        split_part(text, ' ', 1) AS column_name,
        substr(text, strpos(text, ' ') + 1) AS declared_type
    FROM lines c
    WHERE text LIKE '% %' AND text NOT LIKE 'pk %'
)
SELECT
    table_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY line_no) - 1)::INT AS position,
    column_name,
    declared_type,
    CASE
        WHEN declared_type LIKE '%char(%' THEN 'string'
        WHEN declared_type = 'datetime' THEN 'timestamp_ntz'
        ELSE replace(declared_type, ' NOT NULL', '')
    END AS data_type,
    try_cast(regexp_extract(declared_type, 'char\((\d+)\)', 1) AS INT) AS max_length
FROM declared

-- uses: typed_fields
SELECT filename, line_no, column_name, declared_type, tested AS field_value
FROM typed_fields
WHERE CASE
    WHEN declared_type = 'date' THEN NOT regexp_full_match(tested, '\d{4}-\d\d-\d\d')
    WHEN declared_type = 'int' THEN NOT regexp_full_match(tested, '-?[0-9]*')
    WHEN declared_type = 'decimal(12,2)' THEN value_text IS NULL
    WHEN declared_type LIKE 'varchar%' THEN length(tested) > max_length
END

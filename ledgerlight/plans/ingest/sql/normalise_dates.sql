-- uses: typed_fields
SELECT filename, line_no, column_name, normalised, try_cast(value_text AS DATE) AS date_value
FROM typed_fields
WHERE declared_type IN ('date', 'datetime')

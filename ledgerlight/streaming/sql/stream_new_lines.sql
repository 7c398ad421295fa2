-- uses: landed_lines
SELECT DISTINCT target, sha1(content) AS line_sha1, octet_length(content)::INT AS byte_count
FROM landed_lines
WHERE target IS NOT NULL AND line_no > 1

-- Every line with what its path says, its undecoded content and its fields.
SELECT *,
    split_part(filename, '/', 2) AS snapshot,
    regexp_extract(filename, '[^/]*$') AS base_name,
    CASE WHEN ends_with(filename, '_CD.TSV') THEN lower(regexp_extract(filename, '([^/]*)_CD\.TSV$', 1)) END AS target,
    unhex(regexp_extract(hex(line_bytes), '^(?:0D)*((?:..)*?)(?:0D)*(?:0A)?$', 1)) AS content,
    string_split(trim(rtrim(try(decode(line_bytes)), chr(10)), chr(13)), chr(9)) AS fields
FROM dump_lines

-- The new rows of the inventory, without their pk, whose order is free.
SELECT filename,
    sum(octet_length(line_bytes))::BIGINT AS num_bytes,
    strftime(max(modified_at), '%Y-%m-%d') AS last_mod,
    if(filename LIKE '%TSV', count(*) FILTER (hex(line_bytes) LIKE '%0A'), NULL) AS num_lines,
    sha1(unhex(string_agg(hex(line_bytes), '' ORDER BY line_no))) AS sha1_digest,
    if(filename LIKE '%TSV', replace(lower(regexp_extract(filename, '[^/]*$')), '_cd.tsv', ''), NULL) AS target
FROM dump_lines ANTI JOIN recorded_files USING (filename)
WHERE filename LIKE '%zip' OR filename LIKE '%TSV'
GROUP BY filename

SELECT target, filename, try_strptime(split_part(filename, '/', 2), 'data_%Y%m%d')::DATE AS data_date,
    last_mod, num_lines, num_read,
    if(num_lines = 0, 0, trunc((num_lines - num_read)::DOUBLE / num_lines * 1000)::BIGINT / 1000) AS diff,
    error_count, import_dt
FROM file_imports i JOIN recorded_files r USING (filename)
QUALIFY row_number() OVER (PARTITION BY target ORDER BY import_dt DESC, filename DESC, i.pk DESC, r.pk DESC) = 1

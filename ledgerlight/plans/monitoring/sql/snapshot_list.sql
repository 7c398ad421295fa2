SELECT snapshot, (row_number() OVER (ORDER BY snapshot DESC))::INT AS position, count(DISTINCT filename) AS files
FROM (SELECT filename, split_part(filename, '/', 2) AS snapshot FROM recorded_files WHERE filename LIKE '%TSV')
GROUP BY snapshot

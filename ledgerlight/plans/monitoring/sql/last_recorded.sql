SELECT *, split_part(filename, '/', 2) AS snapshot, regexp_replace(filename, '^[^/]*/[^/]*/', '') AS path
FROM recorded_files
QUALIFY pk = max(pk) OVER (PARTITION BY filename)

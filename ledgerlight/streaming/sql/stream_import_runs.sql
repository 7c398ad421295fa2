WITH marked AS (
    SELECT *, split_part(filename, '/', 2) AS snapshot,
        import_dt > lag(import_dt) OVER (PARTITION BY snapshot ORDER BY import_dt) + INTERVAL 30 MINUTE AS starts_run
    FROM file_imports
), numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY snapshot ORDER BY import_dt) AS run FROM marked
)
SELECT snapshot, min(import_dt) AS started_at, max(import_dt) AS last_file_at, count(*) AS attempts,
    count(*) FILTER (num_read = 0) AS zero_reads, sum(num_read)::BIGINT AS num_read, sum(error_count)::BIGINT
        AS error_count
FROM numbered
GROUP BY snapshot, run

-- Each landed snapshot with the one before it.
SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous
FROM (SELECT DISTINCT split_part(filename, '/', 2) AS snapshot FROM dump_lines)

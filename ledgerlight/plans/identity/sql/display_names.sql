-- DuckDB's concat skips nulls, while || gives null.
SELECT *, concat(namt || ' ', ' ' || namf, ' ' || naml, ' ' || nams) AS full_name
FROM filername
WHERE filer_id IS NOT NULL

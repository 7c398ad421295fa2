WITH RECURSIVE ids AS (
    SELECT nullif(trim(filer_id, ' '), '') AS a, nullif(trim(xref_filer_id, ' '), '') AS b FROM filername
), links AS (
    SELECT a, b FROM ids UNION SELECT b, a FROM ids
), reach AS (
    SELECT a AS filer_id, a AS other FROM ids WHERE a IS NOT NULL
    UNION
    SELECT filer_id, b FROM reach JOIN links ON a = other
)
SELECT filer_id, min(other) AS group_id, count(*) AS group_size FROM reach WHERE other IN (SELECT a
    FROM ids) GROUP BY filer_id

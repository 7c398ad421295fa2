-- uses: latest_filer_names
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY filer_id) AS n
    FROM (
        SELECT DISTINCT filer_id, substr(plain, unnest(range(1, length(plain) - 1)), 3) AS gram
        FROM (SELECT filer_id, trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS plain
            FROM latest_filer_names)
    )
)
SELECT a.filer_id AS filer_a, b.filer_id AS filer_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM grams a JOIN grams b USING (gram)
WHERE a.filer_id < b.filer_id
GROUP BY a.filer_id, b.filer_id, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))

WITH kept AS (
    SELECT *, to_json([naml, namf, namt, nams, filer_type, city, st, zip4])::TEXT AS state
    FROM filername
    WHERE filer_id IS NOT NULL AND effect_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filer_id, effect_dt ORDER BY naml, namf, namt, nams, filer_type, city, st,
        zip4) = 1
), changed AS (
    SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY filer_id ORDER BY effect_dt)
)
SELECT filer_id, (row_number() OVER filer)::INT AS version, effect_dt AS valid_from, lead(effect_dt) OVER filer
    AS valid_to,
    naml, namf, namt, nams, filer_type, city, st, zip4
FROM changed
WINDOW filer AS (PARTITION BY filer_id ORDER BY effect_dt)

-- uses: display_names
-- DuckDB sorts nulls last in both directions.
SELECT filer_id, effect_dt, filer_type, full_name, city, st, zip4
FROM display_names
QUALIFY row_number() OVER (
    PARTITION BY filer_id ORDER BY effect_dt DESC, naml, namf, namt, nams, filer_type, city, st, zip4
) = 1

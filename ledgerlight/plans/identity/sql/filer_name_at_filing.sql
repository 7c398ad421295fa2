-- uses: latest_filer_names
SELECT f.filer_id, filing_id, filing_date, n.effect_dt, n.full_name AS name_then, l.full_name AS name_now,
    coalesce(n.full_name != l.full_name, false) AS renamed
FROM filer_filings f
LEFT JOIN display_names n ON n.filer_id = f.filer_id AND n.effect_dt <= filing_date
LEFT JOIN latest_filer_names l ON l.filer_id = f.filer_id
WHERE f.filer_id IS NOT NULL AND filing_id IS NOT NULL AND filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.filer_id, filing_id, filing_date ORDER BY n.effect_dt DESC, naml, namf, namt,
    nams) = 1

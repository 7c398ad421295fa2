-- uses: snapshot_filing_amounts
WITH reports AS (
    SELECT v['filer_id'] AS filer_id, v['filing_id']::BIGINT AS filing_id, v['rpt_start']::DATE AS day
    FROM loaded_records
    WHERE snapshot = 'data_20221126' AND target = 'filer_filings' AND v['filer_id'] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY filer_id, filing_id
        ORDER BY v['filing_sequence']::INT DESC, v['filing_date'] DESC, v['period_id']::INT, v['form_id'], day
    ) = 1
), names AS (
    SELECT v['filer_id'] AS filer_id,
        concat(v['namt'] || ' ', ' ' || v['namf'], ' ' || v['naml'], ' ' || v['nams']) AS name
    FROM loaded_records
    WHERE snapshot = 'data_20221126' AND target = 'filername'
    QUALIFY row_number() OVER (
        PARTITION BY v['filer_id'] ORDER BY v['effect_dt'] DESC, v['naml'], v['namf'], v['namt'], v['nams']
    ) = 1
), dated AS (
    SELECT *, if(year(day) % 2 = 1, year(day), year(day) - 1)::INT AS session_year,
        quarter(day) + if(year(day) % 2 = 1, 0, 4) AS qtr
    FROM snapshot_filing_amounts LEFT JOIN reports USING (filing_id) LEFT JOIN names USING (filer_id)
    WHERE table_name IN ('latt', 'lccm', 'lexp', 'loth', 'lpay')
)
SELECT filer_id, session_year, table_name, coalesce(name, '') AS full_name, count(DISTINCT filing_id) AS filings,
    sum(if(qtr = 1, amount, 0))::DECIMAL(22, 2) AS qtr_1, sum(if(qtr = 2, amount, 0))::DECIMAL(22, 2) AS qtr_2,
    sum(if(qtr = 3, amount, 0))::DECIMAL(22, 2) AS qtr_3, sum(if(qtr = 4, amount, 0))::DECIMAL(22, 2) AS qtr_4,
    sum(if(qtr = 5, amount, 0))::DECIMAL(22, 2) AS qtr_5, sum(if(qtr = 6, amount, 0))::DECIMAL(22, 2) AS qtr_6,
    sum(if(qtr = 7, amount, 0))::DECIMAL(22, 2) AS qtr_7, sum(if(qtr = 8, amount, 0))::DECIMAL(22, 2) AS qtr_8,
    sum(amount)::DECIMAL(22, 2) AS session_total
FROM dated
GROUP BY ALL

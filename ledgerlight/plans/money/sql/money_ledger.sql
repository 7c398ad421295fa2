-- uses: current_records, money_columns
WITH roles AS (
    SELECT table_name AS target,
        arg_min(column_name, position) FILTER (declared_type LIKE 'date%') AS date_column,
        arg_min(column_name, position) FILTER (ends_with(column_name, '_naml')) AS naml_column,
        arg_min(column_name, position) FILTER (ends_with(column_name, '_namf')) AS namf_column
    FROM catalog_columns
    GROUP BY 1
    HAVING bool_or(column_name = 'tran_id')
), owners AS (
    SELECT v['filing_id']::BIGINT AS filing_id, count(DISTINCT v['filer_id']) AS filers, min(v['filer_id']) AS filer_id
    FROM loaded_records
    WHERE snapshot = 'data_20221126' AND target = 'filer_filings'
    GROUP BY 1
), names AS (
    SELECT v['filer_id'] AS filer_id,
        concat(v['namt'] || ' ', ' ' || v['namf'], ' ' || v['naml'], ' ' || v['nams']) AS full_name
    FROM loaded_records
    WHERE snapshot = 'data_20221126' AND target = 'filername'
    QUALIFY row_number() OVER (
        PARTITION BY v['filer_id']
        ORDER BY v['effect_dt'] DESC, v['naml'], v['namf'], v['namt'], v['nams'], v['filer_type'], v['city'], v['st']
    ) = 1
)
SELECT filename, line_no, target AS table_name, split_part(label, '-', 2) AS column_name, filing_id, amend_id,
    v['form_type'] AS form_type, v['tran_id'] AS tran_id, v['memo_code'] AS memo_code,
    v[if(target = 's497', 'ctrib_date', date_column)]::DATE AS tran_date,
    v[if(target = 's401', 'payee_naml', naml_column)] AS party_naml,
    v[if(target = 's401', 'payee_namf', namf_column)] AS party_namf,
    v[split_part(label, '-', 2)]::DECIMAL(12, 2) AS amount,
    coalesce(filers, 0) AS filers, filer_id, coalesce(full_name, '') AS full_name
FROM current_records
JOIN roles USING (target)
JOIN money_columns ON split_part(label, '-', 1) = target
LEFT JOIN owners USING (filing_id)
LEFT JOIN names USING (filer_id)
WHERE snapshot = 'data_20221126' AND amount != 0

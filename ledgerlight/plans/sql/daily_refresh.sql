-- uses: snapshot_filing_amounts, period_labels
WITH fresh AS (SELECT target, v FROM loaded_records WHERE snapshot = 'data_20221126'),
chosen AS (
    SELECT v['filer_id'] AS filer_id, v['filing_id']::BIGINT AS filing_id, v['filing_sequence']::INT AS filing_sequence,
        v['period_id']::BIGINT AS period_id, v['form_id'] AS form_id, v['rpt_start'] AS rpt_start, v['rpt_end']
            AS rpt_end
    FROM fresh
    WHERE target = 'filer_filings' AND v['filing_date'] BETWEEN '2022-01-01' AND '2022-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY filer_id ORDER BY filing_id, filing_sequence, period_id, form_id, rpt_start, rpt_end
    ) = 1
), named AS (
    SELECT v['filer_id'] AS filer_id, v
    FROM fresh
    WHERE target = 'filername'
    QUALIFY row_number() OVER (
        PARTITION BY filer_id
        ORDER BY v['effect_dt'] DESC, v['naml'], v['namf'], v['namt'], v['nams'], v['filer_type'], v['city'], v['st'],
            v['zip4']
    ) = 1
), totals AS (
    SELECT filing_id, sum(amount)::DECIMAL(22, 2) AS amounts_sum,
        string_agg(
            label || if(amount < 0, ': $-', ': $') || format('{:,}',
                trunc(abs(amount))::BIGINT) || right(amount::TEXT, 3),
            '; ' ORDER BY place
        ) AS amounts
    FROM snapshot_filing_amounts JOIN money_columns ON label = table_name || '-' || column_name
    GROUP BY filing_id
)
SELECT filer_id, filing_id, filing_sequence, period_id, form_id, form_name, v['filer_type'] AS filer_type,
    concat(v['namt'] || ' ', ' ' || v['namf'], ' ' || v['naml'], ' ' || v['nams']) AS full_name,
    v['city'] AS city, v['st'] AS st, v['zip4'] AS zip4, v['effect_dt']::DATE AS effect_dt, period,
    CASE
        WHEN rpt_start IS NOT DISTINCT FROM rpt_end THEN rpt_start
        ELSE coalesce(rpt_start, '?') || ' to ' || coalesce(rpt_end, '?')
    END AS rpt_covers,
    coalesce(amounts, '') AS amounts, coalesce(amounts_sum, 0) AS amounts_sum
FROM chosen
LEFT JOIN named USING (filer_id)
LEFT JOIN period_labels USING (period_id)
LEFT JOIN form_type_names ON form_type = form_id
LEFT JOIN totals USING (filing_id)

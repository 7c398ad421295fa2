-- uses: latest_filer_names, filing_amount_totals, period_labels
-- Every filing row with all that a listing shows, and its place in the order that picks a filer's first.
SELECT filing_date, filer_id, filing_id, filing_sequence, period_id, form_id, form_name, filer_type,
    coalesce(full_name, '') AS full_name, city, st, zip4, effect_dt, period,
    CASE
        WHEN rpt_start = rpt_end THEN rpt_start::TEXT
        WHEN rpt_start IS NOT NULL OR rpt_end IS NOT NULL
            THEN coalesce(rpt_start::TEXT, '?') || ' to ' || coalesce(rpt_end::TEXT, '?')
    END AS rpt_covers,
    coalesce(amounts, '') AS amounts, coalesce(amounts_sum, 0) AS amounts_sum,
    row_number() OVER (ORDER BY filing_id, filing_sequence, period_id, form_id, rpt_start, rpt_end) AS place
FROM filer_filings
LEFT JOIN latest_filer_names USING (filer_id)
LEFT JOIN period_labels USING (period_id)
LEFT JOIN form_type_names ON form_type = form_id
LEFT JOIN filing_amount_totals USING (filing_id)

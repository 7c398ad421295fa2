SELECT period_id, coalesce(year(start_date)::TEXT, '????') || ' Q' || coalesce(nullif(right(period_desc, 1), ''), '?')
    AS period
FROM filing_period
WHERE start_date IS NOT NULL OR period_desc IS NOT NULL

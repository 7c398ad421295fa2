WITH kept AS (
    SELECT filer_id, greatest(filing_date - deadline, 0) AS days_late
    FROM filer_filings JOIN filing_period USING (period_id)
    WHERE filing_sequence = 0 AND filer_id IS NOT NULL AND filing_id IS NOT NULL
        AND filing_date < DATE '2030-01-01' AND deadline IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filer_id, filing_id ORDER BY filing_date, period_id) = 1
)
SELECT filer_id, count(*) AS filings, count(*) FILTER (days_late > 0) AS late, sum(days_late)::BIGINT
    AS total_days_late,
    max(days_late)::INT AS max_days_late, rank() OVER (ORDER BY sum(days_late) DESC) AS late_rank
FROM kept
GROUP BY filer_id

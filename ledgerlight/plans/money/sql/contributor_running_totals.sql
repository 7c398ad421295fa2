-- uses: named_gifts
WITH by_day AS (
    SELECT naml, namf, zip5, rcpt_date, sum(amount)::DECIMAL(22, 2) AS day_total
    FROM named_gifts
    WHERE rcpt_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT naml, namf, zip5, d.rcpt_date, d.day_total,
    (sum(e.day_total) FILTER (year(e.rcpt_date) = year(d.rcpt_date)))::DECIMAL(22, 2) AS year_to_date,
    (sum(e.day_total) FILTER (d.rcpt_date - e.rcpt_date < 90))::DECIMAL(22, 2) AS last_90_days
FROM by_day d JOIN by_day e USING (naml, namf, zip5)
WHERE e.rcpt_date <= d.rcpt_date
GROUP BY ALL

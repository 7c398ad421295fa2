-- uses: current_rcpt, filing_filers
WITH per_filing AS (
    SELECT filer_id,
        coalesce(lower(trim(ctrib_naml, ' ')), '') AS naml,
        coalesce(lower(trim(ctrib_namf, ' ')), '') AS namf,
        coalesce(left(trim(ctrib_zip4, ' '), 5), '') AS zip5,
        rcpt_date, amount, filing_id, count(*) AS lines, count(DISTINCT tran_id) + count(*) - count(tran_id) AS own
    FROM current_rcpt JOIN filing_filers USING (filing_id)
    GROUP BY ALL
), counted AS (
    SELECT filer_id, naml, namf, zip5, rcpt_date, amount,
        sum(lines) AS reports, count(*) AS filings, min(filing_id) AS first_filing_id,
        if(naml = '' OR rcpt_date IS NULL OR amount IS NULL, sum(own), max(own))::BIGINT AS gifts
    FROM per_filing
    GROUP BY filer_id, naml, namf, zip5, rcpt_date, amount
)
SELECT *, (gifts * coalesce(amount, 0))::DECIMAL(22, 2) AS net_amount,
    ((reports - gifts)::BIGINT * coalesce(amount, 0))::DECIMAL(22, 2) AS overcounted
FROM counted

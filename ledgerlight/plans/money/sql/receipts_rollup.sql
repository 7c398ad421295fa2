-- uses: current_rcpt
SELECT (3 - grouping(receipt_year) - grouping(state) - grouping(entity))::INT AS depth, receipt_year, state, entity,
    count(*) AS receipts, count(DISTINCT filing_id) AS filings, sum(amount)::DECIMAL(22, 2) AS total, max(amount)
        AS largest
FROM (
    SELECT filing_id, amount, year(rcpt_date)::INT AS receipt_year,
        nullif(lower(trim(ctrib_st, ' ')), '') AS state, nullif(lower(trim(entity_cd, ' ')), '') AS entity
    FROM current_rcpt
)
GROUP BY ROLLUP (receipt_year, state, entity)
HAVING count(*) > 0

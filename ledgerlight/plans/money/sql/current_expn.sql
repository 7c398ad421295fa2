SELECT * FROM expn
WHERE filing_id IS NOT NULL
WINDOW filing AS (PARTITION BY filing_id)
QUALIFY coalesce(max(amend_id) OVER filing, 0) = 0 OR amend_id = max(amend_id) OVER filing

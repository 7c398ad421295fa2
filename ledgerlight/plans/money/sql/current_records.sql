-- uses: loaded_records
-- The loaded records that belong to their filing's current version, in each snapshot and table.
SELECT *, v['filing_id']::BIGINT AS filing_id, v['amend_id']::INT AS amend_id
FROM loaded_records
WHERE v['filing_id'] IS NOT NULL
WINDOW filing AS (PARTITION BY snapshot, target, v['filing_id'])
QUALIFY coalesce(max(amend_id) OVER filing, 0) = 0 OR amend_id = max(amend_id) OVER filing

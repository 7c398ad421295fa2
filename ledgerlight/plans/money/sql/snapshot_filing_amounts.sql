-- uses: loaded_records, money_columns
WITH kept AS (
    SELECT target, v, v['filing_id']::BIGINT AS filing_id, v['amend_id']::INT AS amend_id
    FROM loaded_records
    WHERE snapshot = 'data_20221126' AND v['filing_id'] IS NOT NULL
    WINDOW filing AS (PARTITION BY target, v['filing_id'])
    QUALIFY coalesce(max(amend_id) OVER filing, 0) = 0 OR amend_id = max(amend_id) OVER filing
)
SELECT filing_id, target AS table_name, split_part(label, '-', 2) AS column_name,
    sum(v[split_part(label, '-', 2)]::DECIMAL(12, 2))::DECIMAL(22, 2) AS amount
FROM kept JOIN money_columns ON split_part(label, '-', 1) = target
GROUP BY 1, 2, 3
HAVING amount != 0

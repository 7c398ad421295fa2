-- uses: loaded_records, snapshot_steps
SELECT v['filing_id']::INT AS filing_id, v['amend_id']::INT AS amend_id, v['line_item']::INT AS line_item,
    v['tran_id'] AS tran_id, v['ctrib_naml'] AS ctrib_naml, v['rcpt_date']::DATE AS rcpt_date,
    v['amount']::DECIMAL(12, 2) AS amount,
    min(snapshot) OVER line AS first_snapshot, snapshot AS last_snapshot,
    snapshot != (SELECT max(snapshot) FROM snapshot_steps) AS withdrawn
FROM loaded_records
WHERE target = 'rcpt' AND v['filing_id'] || v['amend_id'] || v['line_item'] IS NOT NULL
WINDOW line AS (PARTITION BY v['filing_id'], v['amend_id'], v['line_item'])
QUALIFY row_number() OVER (line ORDER BY snapshot DESC, filename DESC, line_no DESC) = 1

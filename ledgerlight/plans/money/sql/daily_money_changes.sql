-- uses: current_records, money_columns, snapshot_steps
WITH states AS (
    SELECT snapshot, target AS table_name, filing_id, max(amend_id) AS amend_id,
        count(DISTINCT (filename, line_no)) AS lines,
        coalesce(sum(v[split_part(label, '-', 2)]::DECIMAL(12, 2)), 0) AS total
    FROM current_records JOIN money_columns ON split_part(label, '-', 1) = target
    GROUP BY 1, 2, 3
), earlier AS (
    SELECT steps.snapshot, states.* EXCLUDE (snapshot) FROM states JOIN snapshot_steps steps ON states.snapshot = previous
)
SELECT snapshot, table_name, filing_id,
    CASE
        WHEN o.lines IS NULL THEN 'new'
        WHEN n.lines IS NULL THEN 'withdrawn'
        ELSE ['reverted', 'edited', 'amended'][2 + sign(coalesce(n.amend_id, 0)::BIGINT - coalesce(o.amend_id, 0))]
    END AS change,
    o.amend_id AS old_amend_id, n.amend_id AS new_amend_id,
    coalesce(o.lines, 0) AS old_lines, coalesce(n.lines, 0) AS new_lines,
    coalesce(o.total, 0)::DECIMAL(22, 2) AS old_total, coalesce(n.total, 0)::DECIMAL(22, 2) AS new_total,
    (new_total - old_total)::DECIMAL(22, 2) AS delta
FROM earlier o FULL JOIN states n USING (snapshot, table_name, filing_id)
WHERE snapshot > (SELECT min(snapshot) FROM snapshot_steps)
    AND (o.amend_id IS DISTINCT FROM n.amend_id OR old_lines != new_lines OR delta != 0)

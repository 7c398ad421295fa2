-- uses: committee_transfers
WITH RECURSIVE links AS (SELECT * FROM committee_transfers WHERE total > 0),
nodes AS (
    SELECT filer_id, sum(incoming)::DECIMAL(22, 2) AS received, sum(outgoing)::DECIMAL(22, 2) AS paid, count(*) OVER ()
        AS n
    FROM (SELECT payee_id AS filer_id, total AS incoming, 0 AS outgoing FROM links UNION ALL SELECT payer_id, 0, total
        FROM links)
    GROUP BY filer_id
), scores AS (
    SELECT 0 AS step, filer_id, paid, 1 / n AS score FROM nodes
    UNION ALL
    SELECT idle.step + 1, nodes.filer_id, nodes.paid, 0.15 / n + 0.85 * (coalesce(inflow, 0) + idle.score / n)
    FROM nodes
    JOIN (SELECT step, sum(if(paid = 0, score, 0)) AS score FROM scores GROUP BY step) idle ON idle.step < 20
    LEFT JOIN (
        SELECT payee_id, sum(score * total::DOUBLE / paid::DOUBLE) AS inflow
        FROM scores JOIN links ON payer_id = filer_id
        GROUP BY payee_id
    ) ON payee_id = nodes.filer_id
)
SELECT filer_id, score, received, nodes.paid FROM scores JOIN nodes USING (filer_id) WHERE step = 20

-- uses: committee_transfers
WITH RECURSIVE links AS (SELECT * FROM committee_transfers WHERE total > 0),
levels AS (
    SELECT payer_id AS source_id, 0 AS hops, [payer_id] AS frontier, [payer_id] AS seen
    FROM (SELECT payer_id FROM links GROUP BY payer_id ORDER BY sum(total) DESC, payer_id LIMIT 10)
    UNION ALL
    SELECT source_id, hops + 1, list(DISTINCT payee_id), any_value(seen) || list(DISTINCT payee_id)
    FROM (SELECT source_id, hops, seen, unnest(frontier) AS payer_id FROM levels) JOIN links USING (payer_id)
    WHERE NOT list_contains(seen, payee_id)
    GROUP BY source_id, hops
)
SELECT source_id, unnest(frontier) AS filer_id, hops FROM levels WHERE hops > 0

WITH transactions AS (
    SELECT filing_id, amend_id, tran_id, sum(coalesce(amount, 0)) AS worth
    FROM rcpt
    WHERE filing_id IS NOT NULL AND amend_id IS NOT NULL AND tran_id IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT filing_id, amend_id, lag(amend_id) OVER (PARTITION BY filing_id ORDER BY amend_id) AS previous_amend_id
    FROM transactions
    GROUP BY filing_id, amend_id
), compared AS (
    SELECT s.*, tran_id,
        max(worth) FILTER (t.amend_id = s.amend_id) AS now, max(worth) FILTER (t.amend_id = previous_amend_id)
            AS earlier
    FROM steps s JOIN transactions t ON t.filing_id = s.filing_id AND t.amend_id IN (s.amend_id, previous_amend_id)
    WHERE previous_amend_id IS NOT NULL
    GROUP BY ALL
)
SELECT filing_id, amend_id, previous_amend_id,
    count(*) - count(earlier) AS added, count(*) - count(now) AS removed,
    count(*) FILTER (now != earlier) AS changed, count(*) FILTER (now = earlier) AS unchanged,
    (sum(now) - sum(earlier))::DECIMAL(22, 2) AS amount_delta
FROM compared
GROUP BY ALL

-- uses: loaded_records
WITH last_loads AS (
    SELECT target, max(snapshot) AS snapshot
    FROM file_headers
    WHERE snapshot = 'data_20221125' OR snapshot = 'data_20221126' AND regexp_matches(upper(target), 'RCPT|FILER')
    GROUP BY target
)
SELECT v['filer_id'] AS filer_id, target AS table_name, v['filing_id']::BIGINT AS filing_id, count(*) AS row_count,
    snapshot
FROM loaded_records JOIN last_loads USING (target, snapshot)
WHERE v['filer_id'] IS NOT NULL
GROUP BY ALL

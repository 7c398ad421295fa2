-- uses: loaded_records
WITH loaded AS (SELECT * FROM loaded_records WHERE snapshot = 'data_20221126'),
memos AS (SELECT v['ref_no'] AS ref_no FROM loaded WHERE target = 'text_memo' AND v['ref_no'] IS NOT NULL),
cited AS (
    SELECT DISTINCT unnest([target, 'all']) AS source, v['memo_refno'] AS ref_no FROM loaded
        WHERE v['memo_refno'] IS NOT NULL
)
SELECT source,
    (SELECT count(*) FROM cited WHERE cited.source = s.source) AS target,
    (SELECT count(*) FROM memos WHERE ref_no NOT IN (SELECT ref_no FROM cited
        WHERE cited.source = s.source)) AS missing,
    (SELECT count(*) FROM cited WHERE cited.source = s.source AND ref_no NOT IN (SELECT ref_no
        FROM memos)) AS without_memo
FROM (SELECT table_name AS source FROM catalog_columns WHERE column_name = 'memo_refno' UNION ALL SELECT 'all') s

WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE is_document
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT asked.id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (10 + 90 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM terms asked JOIN postings USING (term), corpus
    WHERE NOT asked.is_document
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10

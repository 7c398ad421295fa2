WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda place: array_to_string(words[place:place + 3], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles

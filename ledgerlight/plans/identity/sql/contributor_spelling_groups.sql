WITH RECURSIVE spellings AS (
    SELECT left(ctrib_zip4, 5) AS zip5,
        lower(trim(ctrib_naml, ' ')) || ', ' || coalesce(lower(trim(ctrib_namf, ' ')), '') AS spelling,
        count(*) AS row_count
    FROM rcpt
    WHERE entity_cd = 'IND' AND trim(ctrib_naml, ' ') != '' AND regexp_matches(ctrib_zip4, '^[0-9]{5}')
    GROUP BY ALL
), gaps AS (
    -- Two spellings are one edit apart if they agree before and after a gap of at most one character.
    SELECT zip5, spelling, left(spelling, i // 2) AS head, substr(spelling, i // 2 + 1 + i % 2) AS tail
    FROM (SELECT *, unnest(range(2 * length(spelling) + 1)) AS i FROM spellings)
), links AS (
    SELECT DISTINCT zip5, a.spelling AS other, b.spelling AS onward FROM gaps a JOIN gaps b USING (zip5, head, tail)
), reach AS (
    SELECT zip5, spelling, spelling AS other FROM spellings
    UNION
    SELECT zip5, spelling, onward FROM reach JOIN links USING (zip5, other)
)
SELECT own.zip5, own.spelling, own.row_count,
    first(s.spelling ORDER BY s.row_count DESC, s.spelling) AS main_spelling, count(*) AS group_size
FROM spellings own
JOIN reach USING (zip5, spelling)
JOIN spellings s ON s.zip5 = own.zip5 AND s.spelling = other
GROUP BY ALL

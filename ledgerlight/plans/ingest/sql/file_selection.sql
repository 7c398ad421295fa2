-- uses: landed_lines
SELECT DISTINCT filename, target,
    target IS NOT NULL AS by_default,
    coalesce(regexp_matches(upper(target) || '_CD.TSV', 'RCPT|CVR2|S49'), false) AS by_include,
    coalesce(NOT regexp_matches(upper(target) || '_CD.TSV', '^(CVR|S[0-9]+_|NAME)'), false) AS by_skip,
    by_include AS by_both
FROM landed_lines

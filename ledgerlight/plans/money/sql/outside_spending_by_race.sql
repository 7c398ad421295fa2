-- uses: current_expn, filing_filers
WITH cleaned AS (
    SELECT filing_id, year(expn_date)::INT AS spend_year, coalesce(amount, 0) AS amount,
        coalesce(lower(trim(cand_naml, ' ')), '') AS surname,
        coalesce(lower(trim(sup_opp_cd, ' ')), '') AS stance,
        list_transform(
            CASE WHEN surname != '' THEN [cand_naml, cand_namf, office_cd, dist_no] ELSE [bal_name, '', '', bal_num] END,
            lambda text: coalesce(lower(trim(text, ' ')), '')
        ) AS race,
        CASE WHEN surname != '' THEN 'candidate' WHEN race = ['', '', '', ''] THEN 'unknown' ELSE 'measure' END AS kind
    FROM current_expn
    WHERE form_type = 'D' AND memo_code IS NULL
), totals AS (
    SELECT kind, race, spend_year, count(*) AS payments,
        sum(if(stance = 's', amount, 0))::DECIMAL(22, 2) AS supporting,
        sum(if(stance = 'o', amount, 0))::DECIMAL(22, 2) AS opposing,
        sum(if(stance IN ('s', 'o'), 0, amount))::DECIMAL(22, 2) AS unstated
    FROM cleaned
    GROUP BY ALL
), filers AS (
    SELECT kind, race, spend_year, count(*) AS spenders, first(filer_id ORDER BY spent DESC, filer_id) AS top_filer_id
    FROM (
        SELECT kind, race, spend_year, filer_id, sum(amount) AS spent
        FROM cleaned JOIN filing_filers USING (filing_id)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT t.kind, t.race[1] AS name, t.race[2] AS first_name, t.race[3] AS office, t.race[4] AS race_no, t.spend_year,
    payments, supporting, opposing, unstated, coalesce(spenders, 0) AS spenders, top_filer_id
FROM totals t
LEFT JOIN filers f ON t.kind = f.kind AND t.race = f.race AND t.spend_year IS NOT DISTINCT FROM f.spend_year

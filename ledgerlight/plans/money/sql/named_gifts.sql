-- uses: current_rcpt
SELECT filing_id, rcpt_date, amount,
    lower(trim(ctrib_naml, ' ')) AS naml,
    coalesce(lower(trim(ctrib_namf, ' ')), '') AS namf,
    coalesce(left(trim(ctrib_zip4, ' '), 5), '') AS zip5
FROM current_rcpt
WHERE trim(ctrib_naml, ' ') != ''

-- uses: current_rcpt
SELECT lower(trim(ctrib_emp, ' ')) AS employer, count(*) AS receipts FROM current_rcpt WHERE employer != '' GROUP BY ALL

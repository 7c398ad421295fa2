-- uses: filing_amounts
SELECT filing_id,
    string_agg(table_name || '-' || column_name || ': ' || amount_text, '; ' ORDER BY table_name, column_name)
        AS amounts,
    sum(amount)::DECIMAL(22, 2) AS amounts_sum
FROM filing_amounts
GROUP BY filing_id

SELECT form_type, form_name,
    count(*) FILTER (year(filing_date) = 2015) AS count_2015, count(*) FILTER (year(filing_date) = 2016) AS count_2016,
    count(*) FILTER (year(filing_date) = 2017) AS count_2017, count(*) FILTER (year(filing_date) = 2018) AS count_2018,
    count(*) FILTER (year(filing_date) = 2019) AS count_2019, count(*) FILTER (year(filing_date) = 2020) AS count_2020,
    count(*) FILTER (year(filing_date) = 2021) AS count_2021, count(*) FILTER (year(filing_date) = 2022) AS count_2022,
    count(form_id) AS count_all
FROM form_type_names LEFT JOIN filer_filings ON form_id = form_type
GROUP BY ALL

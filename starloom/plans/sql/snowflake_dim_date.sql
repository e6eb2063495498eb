SELECT
    md5(concat_ws(
        '|', 'dim_date',
        coalesce(strlen(moment::VARCHAR), -1), moment
    ))::UUID::VARCHAR AS date_key,
    moment AS transaction_date, coalesce(isodow(moment) >= 6, false) AS is_weekend,
    month(moment) AS month, year(moment) AS year, quarter(moment) AS quarter,
    (quarter(moment) + 1) // 2 AS half_year
FROM (SELECT DISTINCT transaction_time AS moment FROM timed_transactions)

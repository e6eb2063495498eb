SELECT DISTINCT
    md5(concat_ws(
        '|', 'dim_country',
        coalesce(strlen(country), -1), country
    ))::UUID::VARCHAR AS country_key,
    country
FROM retail_customers

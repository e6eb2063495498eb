SELECT DISTINCT
    md5(concat_ws(
        '|', 'dim_city',
        coalesce(strlen(r.city), -1), r.city,
        coalesce(strlen(r.country), -1), r.country
    ))::UUID::VARCHAR AS city_key,
    r.city, r.country, c.country_key, c.country AS linked_country
FROM retail_customers r
LEFT JOIN snowflake_dim_country c ON c.country = if(r.city IS NULL, NULL, r.country)

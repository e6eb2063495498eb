SELECT DISTINCT
    md5(concat_ws(
        '|', 'dim_city',
        coalesce(strlen(city), -1), city
    ))::UUID::VARCHAR AS city_key,
    city
FROM shop_final_staging

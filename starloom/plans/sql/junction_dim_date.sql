SELECT DISTINCT
    md5(concat_ws(
        '|', 'dim_date',
        coalesce(strlen(sale_date::VARCHAR), -1), sale_date
    ))::UUID::VARCHAR AS date_key,
    sale_date, month, year
FROM shop_final_staging

SELECT
    md5(concat_ws(
        '|', 'fact_sale',
        coalesce(strlen(sales_id::VARCHAR), -1), sales_id,
        coalesce(strlen(customer_id::VARCHAR), -1), customer_id,
        coalesce(strlen(first_name), -1), first_name,
        coalesce(strlen(last_name), -1), last_name
    ))::UUID::VARCHAR AS sale_key,
    sales_id, customer_id, first_name, last_name, sale_date
FROM shop_final_staging
WHERE sales_id > 0
QUALIFY row_number() OVER (
    PARTITION BY sales_id, customer_id, first_name, last_name ORDER BY sale_date NULLS FIRST
) = 1

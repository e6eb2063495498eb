SELECT
    md5(concat_ws(
        '|', 'dim_product',
        coalesce(strlen(product_id::VARCHAR), -1), product_id,
        coalesce(strlen(product_name), -1), product_name
    ))::UUID::VARCHAR AS product_key,
    product_id, product_name, description, category, image, rating
FROM shop_final_staging
QUALIFY row_number() OVER (
    PARTITION BY product_id, product_name ORDER BY description, category, image, rating
) = 1

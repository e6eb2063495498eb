SELECT
    md5(concat_ws(
        '|', 'dim_product',
        coalesce(strlen(product_id), -1), product_id,
        coalesce(strlen(product_name), -1), product_name
    ))::UUID::VARCHAR AS product_key,
    product_id, product_name, category, price
FROM product_members

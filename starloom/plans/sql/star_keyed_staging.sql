SELECT
    row_label, transaction_id,
    CASE WHEN has_customer THEN md5(concat_ws(
        '|', 'dim_customer',
        coalesce(strlen(customer_id), -1), customer_id,
        coalesce(strlen(first_name), -1), first_name,
        coalesce(strlen(last_name), -1), last_name
    ))::UUID::VARCHAR END AS customer_key,
    CASE WHEN has_product THEN md5(concat_ws(
        '|', 'dim_product',
        coalesce(strlen(product_id), -1), product_id,
        coalesce(strlen(product_name), -1), product_name
    ))::UUID::VARCHAR END AS product_key,
    has_customer, has_product, first_name, last_name, product_name,
    transaction_price AS price, loaded
FROM linked_transactions

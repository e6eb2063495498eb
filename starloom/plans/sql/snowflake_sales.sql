-- The snowflake's facts, read through their keys.
SELECT
    md5(concat_ws(
        '|', 'fact_transaction',
        coalesce(strlen(transaction_id), -1), transaction_id
    ))::UUID::VARCHAR AS transaction_key,
    t.transaction_id, t.quantity, t.transaction_price, t.sales, d.* EXCLUDE (date_key),
    t.customer_id, t.first_name, t.last_name, h.city, h.country,
    t.product_id, t.product_name, t.category
FROM linked_transactions t
JOIN snowflake_dim_date d ON t.transaction_time IS NOT DISTINCT FROM d.transaction_date
LEFT JOIN (SELECT DISTINCT customer_id, city, country FROM snowflake_dim_customer) h
    ON t.customer_id = h.customer_id
WHERE t.loaded

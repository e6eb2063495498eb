-- The star's facts, read through their keys.
SELECT
    md5(concat_ws(
        '|', 'fact_transaction',
        coalesce(strlen(transaction_id), -1), transaction_id
    ))::UUID::VARCHAR AS transaction_key,
    transaction_id, transaction_date, quantity, transaction_price, sales,
    customer_id, first_name, last_name, city, country, age, gender,
    product_id, product_name, category
FROM linked_transactions
WHERE loaded

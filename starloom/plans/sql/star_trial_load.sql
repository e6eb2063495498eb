SELECT
    transaction_id, transaction_date, quantity, transaction_price, sales,
    customer_id, product_id, product_name
FROM (SELECT * FROM linked_transactions ORDER BY row_label LIMIT 10000)
WHERE loaded

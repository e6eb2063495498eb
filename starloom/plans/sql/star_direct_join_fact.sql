SELECT
    t.row_label, t.transactionid AS transaction_id, t.timestamp AS timestamp_text, t.quantity,
    p.price AS transaction_price, c.customer_id, c.first_name, c.last_name,
    p.product_id, p.product_name
FROM retail_transactions t
LEFT JOIN customer_members c ON t.customerid = c.customer_id
LEFT JOIN product_members p ON t.productid = p.product_id

-- Every exported transaction beside the primary members with its ids.
SELECT
    t.row_label, t.transactionid AS transaction_id, t.customerid, t.productid,
    t.transaction_time, t.transaction_time::DATE AS transaction_date,
    t.quantity, p.price AS transaction_price, t.quantity * p.price AS sales,
    c.customer_id, c.first_name, c.last_name, c.city, c.country, c.age, c.gender,
    p.product_id, p.product_name, p.category,
    c.row_label IS NOT NULL AS has_customer, p.row_label IS NOT NULL AS has_product,
    t.row_label = min(t.row_label) OVER (PARTITION BY t.transactionid) AS loaded
FROM timed_transactions t
LEFT JOIN (SELECT * FROM customer_members WHERE is_primary) c
    ON t.customerid IS NOT DISTINCT FROM c.customer_id
LEFT JOIN (SELECT * FROM product_members WHERE is_primary) p
    ON t.productid IS NOT DISTINCT FROM p.product_id

-- The accepted lines of the later files beside the primary members with their ids.
SELECT
    l.line_id, l.transaction_id, l.transaction_time, l.quantity,
    p.price AS transaction_price, l.quantity * p.price AS sales, c.customer_id, p.product_id
FROM csv_drop_ingest l
LEFT JOIN (SELECT * FROM customer_members WHERE is_primary) c
    ON l.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN (SELECT * FROM product_members WHERE is_primary) p
    ON l.product_id IS NOT DISTINCT FROM p.product_id

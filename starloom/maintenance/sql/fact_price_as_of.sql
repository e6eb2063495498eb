SELECT
    t.transaction_id, t.productid AS product_id, t.transaction_time, t.quantity,
    t.transaction_price AS listed_price,
    if(u.update_id IS NULL, t.transaction_price, u.price) AS price_as_of,
    u.update_id, t.quantity * price_as_of AS sales
FROM linked_transactions t
LEFT JOIN product_changes u ON u.product_id = t.productid AND u.changed_at <= t.transaction_time
WHERE t.loaded
QUALIFY row_number() OVER (
    PARTITION BY t.row_label ORDER BY u.changed_at DESC, u.update_id DESC
) = 1

WITH late_customers AS (
    SELECT * FROM customer_changes ANTI JOIN customer_members USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
), late_products AS (
    SELECT * FROM product_changes ANTI JOIN product_members USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    t.transaction_id,
    c.update_id IS NOT NULL AS customer_repaired, p.update_id IS NOT NULL AS product_repaired,
    coalesce(t.customer_id, c.customer_id) AS customer_id,
    coalesce(t.last_name, c.last_name) AS last_name,
    coalesce(t.product_id, p.product_id) AS product_id,
    coalesce(t.product_name, p.product_name) AS product_name,
    coalesce(t.transaction_price, p.price) AS transaction_price,
    coalesce(t.sales, t.quantity * p.price) AS sales
FROM linked_transactions t
LEFT JOIN late_customers c ON t.customerid = c.customer_id
LEFT JOIN late_products p ON t.productid = p.product_id
WHERE t.loaded AND NOT (t.has_customer AND t.has_product)

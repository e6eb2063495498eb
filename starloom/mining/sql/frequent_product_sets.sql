WITH RECURSIVE occurrences AS (
    SELECT sales_id, [product_id] AS products FROM basket_items
    UNION ALL
    SELECT o.sales_id, list_append(o.products, i.product_id)
    FROM occurrences o
    JOIN basket_items i ON i.sales_id = o.sales_id AND i.product_id > o.products[-1]
    QUALIFY count(*) OVER (PARTITION BY o.products, i.product_id) >= 10
)
SELECT
    array_to_string(products, ',') AS product_ids, len(products) AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT sales_id) FROM basket_items) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products

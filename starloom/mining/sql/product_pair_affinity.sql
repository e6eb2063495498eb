WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM basket_items
)
SELECT
    a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS place,
    b.product_id AS partner_id, count(*) AS shared_baskets, count(*) / a.holding AS confidence,
    confidence / (b.holding / (SELECT count(DISTINCT sales_id) FROM items)) AS lift
FROM items a
JOIN items b ON a.sales_id = b.sales_id AND a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
QUALIFY place <= 5

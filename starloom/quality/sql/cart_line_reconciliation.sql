WITH sources AS (
    SELECT
        id AS sales_id, count(*) AS source_lines,
        coalesce(sum(quantity), 0)::BIGINT AS source_quantity,
        count(*) FILTER ((productid IN (SELECT id FROM shop_products)) IS NOT TRUE)
            AS unknown_product_lines
    FROM clean_cart_lines
    GROUP BY id
), facts AS (
    SELECT sales_id, count(*) AS row_count, sum(quantity)::BIGINT AS quantity
    FROM sale_lines
    GROUP BY sales_id
)
SELECT s.*, coalesce(f.row_count, 0) AS fact_rows, coalesce(f.quantity, 0) AS fact_quantity
FROM sources s
LEFT JOIN facts f USING (sales_id)
WHERE source_lines != fact_rows OR source_quantity != fact_quantity

SELECT
    product_id, product_name, max(l.stock) AS stock, sum(l.quantity)::BIGINT AS quantity,
    (max(l.stock) - sum(l.quantity))::BIGINT AS remaining,
    min(sale_date) FILTER (reached) AS run_out_date
FROM (
    SELECT *, sum(quantity) OVER (product ORDER BY sale_date) >= max(stock) OVER product AS reached
    FROM sale_lines
    WHERE sale_date IS NOT NULL
    WINDOW product AS (PARTITION BY product_id, product_name)
) l
GROUP BY product_id, product_name

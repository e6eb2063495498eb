SELECT
    product_id, product_name, p.category, p.rating, count(sales_id) > 0 AS sold,
    count(DISTINCT sales_id) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(total_sale), 0) AS total_sale, max(sale_date) AS last_sale_date
FROM junction_dim_product p
LEFT JOIN sale_lines USING (product_id, product_name)
GROUP BY ALL

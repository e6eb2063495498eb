SELECT
    product_id, product_name, customer_id, first_name, last_name, s.sale_date, sales_id, quantity,
    p.product_key, c.customer_key, d.date_key,
    p.category AS linked_category, c.email AS linked_email, d.sale_date AS linked_date
FROM shop_final_staging s
JOIN junction_dim_product p USING (product_id, product_name)
JOIN junction_dim_customer c USING (customer_id, first_name, last_name)
LEFT JOIN junction_dim_date d ON s.sale_date = d.sale_date

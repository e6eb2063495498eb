-- The shop's junction rows, read through their keys.
SELECT
    s.price, s.quantity, s.price * s.quantity AS total_sale, s.count AS stock,
    sales_id, h.sale_date, customer_id, first_name, last_name, c.city,
    product_id, product_name, p.category
FROM shop_final_staging s
JOIN junction_fact_sale h USING (sales_id, customer_id, first_name, last_name)
JOIN junction_dim_customer c USING (customer_id, first_name, last_name)
JOIN junction_dim_product p USING (product_id, product_name)

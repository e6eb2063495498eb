SELECT
    city, customers,
    count(DISTINCT (customer_id, first_name, last_name)) FILTER (sales_id > 0) AS buyers,
    customers - buyers AS idle_customers,
    count(DISTINCT (sales_id, customer_id, first_name, last_name)) FILTER (sales_id > 0)
        AS sale_count,
    coalesce(sum(total_sale), 0) AS total_sale
FROM junction_dim_city
LEFT JOIN sale_lines USING (city)
GROUP BY city, customers

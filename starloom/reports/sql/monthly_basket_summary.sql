SELECT
    date_trunc('month', sale_date)::DATE AS month_start, count(*) AS baskets,
    count(*) FILTER (products = 1) AS single_product_baskets,
    avg(products) AS mean_size, avg(amount) AS mean_value, median(amount) AS median_value
FROM (
    SELECT sale_date, count(DISTINCT product_id) AS products, sum(total_sale) AS amount
    FROM sale_lines
    GROUP BY sales_id, customer_id, first_name, last_name, sale_date
)
GROUP BY month_start

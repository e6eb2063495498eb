SELECT
    customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    max(max(transaction_date)) OVER () - max(transaction_date) AS recency_days,
    count(*) AS transactions, count(DISTINCT transaction_date) AS active_days,
    coalesce(sum(sales), 0) AS sales, cume_dist() OVER (ORDER BY count(*)) AS frequency_percentile
FROM star_sales
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY customer_id

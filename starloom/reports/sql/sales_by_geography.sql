SELECT
    CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
    country, city, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales), 0) AS sales
FROM snowflake_sales
GROUP BY ROLLUP (country, city)

SELECT
    CASE grouping(half_year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'half_year' ELSE 'year'
    END AS grain,
    year, half_year, quarter, month,
    count(*) AS transactions, count(*) FILTER (is_weekend) AS weekend_transactions,
    coalesce(sum(s.sales), 0) AS sales,
    coalesce(sum(s.sales) FILTER (is_weekend), 0) AS weekend_sales,
    coalesce(sum(s.sales) FILTER (NOT is_weekend), 0) AS weekday_sales
FROM snowflake_sales s
WHERE transaction_date IS NOT NULL
GROUP BY year, ROLLUP (half_year, quarter, month)

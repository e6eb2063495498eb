WITH months AS (
    SELECT
        category, date_trunc('month', transaction_date)::DATE AS month_start,
        coalesce(sum(sales), 0) AS sales
    FROM star_sales
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.category, m.month_start, m.sales,
    sum(e.sales) FILTER (e.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_month_sales,
    sum(e.sales) FILTER (e.month_start = m.month_start - INTERVAL 1 YEAR) AS previous_year_sales,
    sum(e.sales) FILTER (year(e.month_start) = year(m.month_start)) AS year_to_date_sales
FROM months m
JOIN months e ON e.category IS NOT DISTINCT FROM m.category AND e.month_start <= m.month_start
GROUP BY m.category, m.month_start, m.sales

WITH visits AS (
    SELECT
        customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM star_sales
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT
    cohort_month, date_diff('month', cohort_month, month_start) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS source_rows, coalesce(sum(quantity), 0)::BIGINT AS source_quantity,
    count(*) FILTER (loaded) AS fact_rows,
    coalesce(sum(quantity) FILTER (loaded), 0)::BIGINT AS fact_quantity,
    count(*) FILTER (NOT loaded) AS dropped_rows,
    count(*) FILTER (loaded AND NOT has_customer) AS no_customer,
    count(*) FILTER (loaded AND NOT has_product) AS no_product,
    count(*) FILTER (loaded AND t.sales IS NULL) AS no_sales,
    coalesce(sum(t.sales) FILTER (loaded), 0) AS sales
FROM linked_transactions t
GROUP BY month_start

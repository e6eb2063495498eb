WITH described AS (
    SELECT 'retail:' || customerid AS account, row_label, NULL AS customer_id,
        firstname AS first_name, lastname AS last_name, city
    FROM retail_customers
    UNION ALL
    SELECT 'shop:' || customer_id, NULL, customer_id, first_name, last_name, city
    FROM junction_dim_customer
), names AS (
    SELECT * FROM described JOIN customer_identity_clusters USING (account)
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id ORDER BY row_label NULLS LAST, customer_id, first_name, last_name
    ) = 1
), sales AS (
    SELECT 'retail:' || customer_id AS account, 'retail' AS channel, sales, transaction_date AS day
    FROM star_sales
    UNION ALL
    SELECT 'shop:' || customer_id, 'shop', total_sale, sale_date FROM sale_lines WHERE customer_id != 0
), figures AS (
    SELECT
        cluster_id,
        count(DISTINCT account) FILTER (account LIKE 'retail:%') AS retail_accounts,
        count(DISTINCT account) FILTER (account LIKE 'shop:%') AS shop_accounts,
        count(*) FILTER (channel = 'retail') AS retail_rows,
        count(*) FILTER (channel = 'shop') AS shop_rows,
        coalesce(sum(sales) FILTER (channel = 'retail'), 0) AS retail_sales,
        coalesce(sum(sales) FILTER (channel = 'shop'), 0) AS shop_sales,
        min(day) AS first_date, max(day) AS last_date
    FROM customer_identity_clusters LEFT JOIN sales USING (account)
    GROUP BY cluster_id
)
SELECT
    md5(concat_ws('|', 'dim_person', strlen(cluster_id), cluster_id))::UUID::VARCHAR AS person_key,
    cluster_id, first_name, last_name, city, figures.* EXCLUDE (cluster_id)
FROM figures LEFT JOIN names USING (cluster_id)

WITH master_rows AS (
    SELECT
        'retail_customers' AS table_name, customerid AS natural_id,
        to_json([firstname, lastname]) AS name, to_json(r) AS content
    FROM (SELECT * EXCLUDE (row_label) FROM retail_customers) r
    UNION ALL
    SELECT 'retail_products', productid, to_json([productname]), to_json(r)
    FROM (SELECT * EXCLUDE (row_label) FROM retail_products) r
    UNION ALL
    SELECT 'shop_products', id::VARCHAR, to_json([title]), to_json(r)
    FROM (SELECT * EXCLUDE (rating), rating.rate, rating.count FROM shop_products) r
    UNION ALL
    SELECT 'shop_users', id::VARCHAR, to_json([firstname, lastname]), to_json(r)
    FROM clean_users r
)
SELECT
    table_name, natural_id, count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows, count(DISTINCT name) AS distinct_names
FROM master_rows
WHERE natural_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

WITH homes AS (
    SELECT r.customerid, c.city_key, c.city, c.country
    FROM retail_customers r
    JOIN snowflake_dim_city c ON r.city = c.city AND r.country IS NOT DISTINCT FROM c.country
    QUALIFY r.row_label = min(r.row_label) OVER (PARTITION BY r.customerid)
)
SELECT m.* EXCLUDE (city, country), h.city_key, h.city, h.country
FROM star_dim_customer m
LEFT JOIN homes h ON m.customer_id = h.customerid

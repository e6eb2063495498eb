WITH offers AS (
    SELECT
        r.customerid, c.city, c.country,
        count(DISTINCT c.city_key) OVER (PARTITION BY r.customerid) AS candidates
    FROM retail_customers r
    JOIN snowflake_dim_city c ON r.city = c.city
    QUALIFY row_number() OVER (
        PARTITION BY r.customerid ORDER BY r.row_label, c.country NULLS LAST
    ) = 1
)
SELECT
    m.customer_id, m.first_name, m.last_name, coalesce(o.candidates, 0) AS candidates,
    o.city, o.country
FROM customer_members m
LEFT JOIN offers o ON m.customer_id = o.customerid

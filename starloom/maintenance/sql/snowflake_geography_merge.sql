WITH moves AS (
    SELECT * FROM customer_changes
    WHERE city IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC
    ) = 1
), mentions AS (
    SELECT city, country, 'stored' AS origin FROM retail_customers
    UNION ALL SELECT city, country, 'changed' FROM customer_changes
    UNION ALL SELECT city, country, 'before' FROM snowflake_dim_customer WHERE city IS NOT NULL
    UNION ALL
    SELECT coalesce(m.city, c.city), if(m.city IS NULL, c.country, m.country), 'after'
    FROM snowflake_dim_customer c
    LEFT JOIN moves m USING (customer_id)
    WHERE coalesce(m.city, c.city) IS NOT NULL
)
SELECT
    city, country, if(city IS NULL, NULL, country) AS linked_country,
    NOT bool_or(origin = 'stored') AS is_new,
    count(*) FILTER (origin = 'before') AS customers_before,
    count(*) FILTER (origin = 'after') AS customers_after
FROM mentions
GROUP BY city, country

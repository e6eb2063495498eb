WITH facts AS (
    SELECT *, max(transaction_date) OVER () - 365 AS cutoff FROM linked_transactions WHERE loaded
), activity AS (
    SELECT customer_id AS id, count(*) AS facts,
        bool_or(coalesce(transaction_date > cutoff, true)) AND customer_id IS NOT NULL AS active
    FROM facts WHERE has_customer GROUP BY customer_id
), raw AS (
    SELECT customerid, count(*) AS raw_rows FROM retail_customers GROUP BY customerid
)
SELECT
    customer_key, d.customer_id,
    if(active, d.first_name, '***Masked***') AS first_name,
    if(active, d.last_name, '***Masked***') AS last_name,
    if(active, d.email, '***Masked***') AS email,
    if(active, d.phone_number, '***Masked***') AS phone_number,
    if(active, d.address, '***Masked***') AS address,
    d.city, d.country, d.age, d.gender, active IS NOT TRUE AS erased,
    if(is_primary, coalesce(facts, 0), 0) AS facts, if(active, raw_rows, 0) AS clear_raw_rows
FROM star_dim_customer d
JOIN customer_members m
    ON [d.customer_id, d.first_name, d.last_name]
    IS NOT DISTINCT FROM [m.customer_id, m.first_name, m.last_name]
LEFT JOIN activity ON id IS NOT DISTINCT FROM d.customer_id
LEFT JOIN raw ON customerid = d.customer_id

WITH members AS (
    SELECT
        customer_id, first_name, last_name, email, username, password, phone,
        street, number, zipcode, latitude, longitude,
        first(city) OVER (PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, city) AS home
    FROM shop_final_staging
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, first_name, last_name
        ORDER BY email, username, street, number, zipcode, latitude, longitude
    ) = 1
)
SELECT
    md5(concat_ws(
        '|', 'dim_customer',
        coalesce(strlen(customer_id::VARCHAR), -1), customer_id,
        coalesce(strlen(first_name), -1), first_name,
        coalesce(strlen(last_name), -1), last_name
    ))::UUID::VARCHAR AS customer_key,
    * EXCLUDE (home)
FROM members
JOIN shop_cities ON city = home

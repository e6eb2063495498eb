WITH states AS (
    SELECT
        *,
        [first_name, last_name, email, phone_number, address, city, country, age::VARCHAR, gender]
            AS state
    FROM (
        SELECT * FROM customer_members WHERE is_primary
        UNION ALL BY NAME
        SELECT * FROM customer_changes
        QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
    )
    WHERE customer_id IS NOT NULL
), openers AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    md5(concat_ws(
        '|', 'dim_customer_history',
        coalesce(strlen(customer_id), -1), customer_id,
        coalesce(strlen(changed_at::VARCHAR), -1), changed_at
    ))::UUID::VARCHAR AS customer_key,
    customer_id, row_number() OVER life AS version,
    first_name, last_name, email, phone_number, address, city, country, age, gender,
    changed_at AS valid_from, lead(changed_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW life AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)

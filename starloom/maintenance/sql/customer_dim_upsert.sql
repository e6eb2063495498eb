WITH states AS (
    SELECT *, [email, phone_number, address, city, country, age::VARCHAR, gender] AS attributes
    FROM (SELECT * FROM customer_members UNION ALL BY NAME SELECT * FROM customer_changes)
)
SELECT
    md5(concat_ws(
        '|', 'dim_customer',
        coalesce(strlen(customer_id), -1), customer_id,
        coalesce(strlen(first_name), -1), first_name,
        coalesce(strlen(last_name), -1), last_name
    ))::UUID::VARCHAR AS customer_key,
    customer_id, first_name, last_name, email, phone_number, address, city, country, age, gender,
    CASE
        WHEN count(row_label) OVER member = 0 THEN 'inserted'
        WHEN attributes IS NOT DISTINCT FROM arg_min(attributes, row_label) OVER member
            THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    action != 'inserted' AS key_kept
FROM states
WINDOW member AS (PARTITION BY customer_id, first_name, last_name)
QUALIFY row_number() OVER (member ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1

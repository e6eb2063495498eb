SELECT
    md5(concat_ws(
        '|', 'dim_customer',
        coalesce(strlen(customer_id), -1), customer_id,
        coalesce(strlen(first_name), -1), first_name,
        coalesce(strlen(last_name), -1), last_name
    ))::UUID::VARCHAR AS customer_key,
    * EXCLUDE (row_label, is_primary)
FROM customer_members

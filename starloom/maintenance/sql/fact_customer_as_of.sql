SELECT
    t.transaction_id, t.customerid AS customer_id, t.transaction_time, t.quantity,
    h.customer_key, h.version, h.last_name, h.city, h.country
FROM linked_transactions t
LEFT JOIN customer_dim_history h
    ON h.customer_id = t.customerid
    AND coalesce(h.valid_from, '-infinity') <= coalesce(t.transaction_time, '-infinity')
    AND coalesce(h.valid_to, 'infinity') > coalesce(t.transaction_time, '-infinity')
WHERE t.loaded

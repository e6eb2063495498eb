WITH secrets AS (
    UNPIVOT (SELECT id, password, phone FROM shop_users)
    ON password, phone INTO NAME secret_kind VALUE secret
), fields AS (
    UNPIVOT (SELECT * FROM junction_dim_customer)
    ON first_name, last_name, email, username, street, zipcode INTO NAME column_name VALUE cell
)
SELECT customer_id, column_name, secret_kind, count(DISTINCT customer_key) AS member_count
FROM fields
JOIN secrets ON id = customer_id
WHERE secret != '' AND contains(lower(cell), lower(secret))
GROUP BY ALL

-- The first exported row of each customer id and name.
SELECT
    row_label, customerid AS customer_id, firstname AS first_name, lastname AS last_name, email,
    phone AS phone_number, address, city, country, age, gender,
    row_label = min(row_label) OVER (PARTITION BY customerid) AS is_primary
FROM retail_customers
QUALIFY row_label = min(row_label) OVER (PARTITION BY customerid, firstname, lastname)

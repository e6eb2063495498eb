-- The distinct customer changes under the warehouse's column names.
SELECT DISTINCT
    update_id, changed_at, customerid AS customer_id, firstname AS first_name,
    lastname AS last_name, email, phone AS phone_number, address, city, country, age, gender
FROM retail_customer_updates

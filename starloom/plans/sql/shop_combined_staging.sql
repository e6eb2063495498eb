-- Sold lines with their users, then unsold products, then users without such a line.
WITH products AS (
    SELECT * RENAME (id AS product_id) FROM clean_products
), users AS (
    SELECT * RENAME (id AS customer_id) FROM clean_users
), sold AS (
    SELECT * RENAME (id AS sales_id) FROM clean_cart_lines JOIN products ON productid = product_id
), staged AS (
    SELECT * FROM sold LEFT JOIN users ON userid = customer_id
    UNION ALL BY NAME
    SELECT * FROM products ANTI JOIN clean_cart_lines ON productid = product_id
    UNION ALL BY NAME
    SELECT * FROM users ANTI JOIN sold ON userid = customer_id
)
-- The staging columns, in the table's order.
SELECT
    product_id, title, description, category, price, image, rate, count,
    sales_id, quantity, date, month, year,
    customer_id, firstname, lastname, email, phone, username, password,
    city, street, number, zipcode, geolocation_lat, geolocation_long
FROM staged

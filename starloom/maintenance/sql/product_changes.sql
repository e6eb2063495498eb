-- The distinct product changes under the warehouse's column names.
SELECT DISTINCT
    update_id, changed_at, productid AS product_id, productname AS product_name, category,
    if(isnan(price), NULL, price) AS price
FROM retail_product_updates

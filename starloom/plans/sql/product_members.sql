-- The first exported row of each product id and name.
SELECT
    row_label, productid AS product_id, productname AS product_name, category,
    if(isnan(price), NULL, price) AS price,
    row_label = min(row_label) OVER (PARTITION BY productid) AS is_primary
FROM retail_products
QUALIFY row_label = min(row_label) OVER (PARTITION BY productid, productname)

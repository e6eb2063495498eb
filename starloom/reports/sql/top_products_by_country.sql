WITH products AS (
    SELECT
        country, year, product_id, product_name,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales), 0) AS sales
    FROM snowflake_sales
    WHERE country IS NOT NULL AND year IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    country, year,
    row_number() OVER (PARTITION BY country, year ORDER BY quantity DESC, product_id) AS place,
    product_id, product_name, quantity, sales
FROM products
QUALIFY place <= 10

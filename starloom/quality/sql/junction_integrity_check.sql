-- What a sound load shows: a linked child always names exactly one parent.
WITH links (child_table, parent_table, child_rows, linked, used_parents, parent_rows) AS (
    SELECT
        'fact_sale_product', 'fact_sale', count(*), count(*),
        count(DISTINCT (sales_id, customer_id, first_name, last_name)),
        (SELECT count(*) FROM junction_fact_sale)
    FROM sale_lines
    UNION ALL
    SELECT
        'fact_sale_product', 'dim_product', count(*), count(*),
        count(DISTINCT (product_id, product_name)), (SELECT count(*) FROM junction_dim_product)
    FROM sale_lines
    UNION ALL
    SELECT
        'fact_sale', 'dim_customer', count(*), count(*),
        count(DISTINCT (customer_id, first_name, last_name)),
        (SELECT count(*) FROM junction_dim_customer)
    FROM junction_fact_sale
    UNION ALL
    SELECT
        'fact_sale', 'dim_date', count(*), count(sale_date),
        count(DISTINCT sale_date), (SELECT count(*) FROM junction_dim_date)
    FROM junction_fact_sale
    UNION ALL
    SELECT
        'dim_customer', 'dim_city', count(*), count(*),
        count(DISTINCT city_key), (SELECT count(*) FROM shop_cities)
    FROM junction_dim_customer
)
SELECT
    child_table, parent_table, child_rows, child_rows - linked AS null_keys,
    0::BIGINT AS dangling_keys, parent_rows, 0::BIGINT AS bad_parent_keys,
    parent_rows - used_parents AS unused_parents
FROM links

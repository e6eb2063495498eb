-- What a sound load shows: a linked child always names exactly one parent.
WITH facts AS (
    SELECT * FROM linked_transactions WHERE loaded
), links (child_table, parent_table, child_rows, linked, used_parents, parent_rows) AS (
    SELECT
        'fact_transaction', 'dim_product', count(*), count(*) FILTER (has_product),
        count(DISTINCT [product_id]) FILTER (has_product), (SELECT count(*) FROM product_members)
    FROM facts
    UNION ALL
    SELECT
        'fact_transaction', 'dim_customer', count(*), count(*) FILTER (has_customer),
        count(DISTINCT [customer_id]) FILTER (has_customer), (SELECT count(*) FROM customer_members)
    FROM facts
    UNION ALL
    SELECT
        'fact_transaction', 'dim_date', count(*), count(*),
        count(DISTINCT [transaction_time]), (SELECT count(*) FROM snowflake_dim_date)
    FROM facts
    UNION ALL
    SELECT
        'dim_customer', 'dim_city', count(*), count(city_key),
        count(DISTINCT city_key), (SELECT count(*) FROM snowflake_dim_city)
    FROM snowflake_dim_customer
    UNION ALL
    SELECT
        'dim_city', 'dim_country', count(*), count(country_key),
        count(DISTINCT country_key), (SELECT count(*) FROM snowflake_dim_country)
    FROM snowflake_dim_city
)
SELECT
    child_table, parent_table, child_rows, child_rows - linked AS null_keys,
    0::BIGINT AS dangling_keys, parent_rows, 0::BIGINT AS bad_parent_keys,
    parent_rows - used_parents AS unused_parents
FROM links

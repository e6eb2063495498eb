WITH arrived AS (
    SELECT * REPLACE ([1, file_id, record_number] AS row_label)
    FROM retail_delivery_staging WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT * REPLACE ([0, row_label] AS row_label), 'customers' AS feed FROM retail_customers
    UNION ALL BY NAME
    SELECT * REPLACE ([0, row_label] AS row_label), 'products' AS feed FROM retail_products
    UNION ALL BY NAME
    SELECT * REPLACE ([0, row_label] AS row_label), 'transactions' AS feed FROM retail_transactions
), customers AS (
    SELECT *, count(DISTINCT [firstname, lastname]) OVER (PARTITION BY customerid) AS members
    FROM arrived WHERE feed = 'customers'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY row_label) = 1
), products AS (
    SELECT *, count(DISTINCT [productname]) OVER (PARTITION BY productid) AS members
    FROM arrived WHERE feed = 'products'
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY row_label) = 1
), facts AS (
    SELECT * FROM arrived WHERE feed = 'transactions'
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY row_label) = 1
)
SELECT
    md5(concat_ws(
        '|', 'fact_transaction', coalesce(strlen(f.transactionid), -1), f.transactionid
    ))::UUID::VARCHAR AS transaction_key,
    f.transactionid AS transaction_id,
    CASE WHEN regexp_matches(f.timestamp, '[+-]\d\d:\d\d$')
        THEN make_timestamp(epoch_us(f.timestamp::TIMESTAMPTZ))
        ELSE f.timestamp::TIMESTAMP
    END::DATE AS transaction_date,
    f.quantity, if(isnan(p.price), NULL, p.price) AS transaction_price,
    f.quantity * transaction_price AS sales,
    c.customerid AS customer_id, c.firstname AS first_name, c.lastname AS last_name,
    c.city, c.country, c.age, c.gender,
    p.productid AS product_id, p.productname AS product_name, p.category,
    f.row_label[1] = 1 AS appended, NOT appended AS key_kept,
    coalesce(c.members, 0) AS customer_members, coalesce(p.members, 0) AS product_members
FROM facts f
LEFT JOIN customers c
    ON f.customerid IS NOT DISTINCT FROM c.customerid AND c.row_label[1] <= f.row_label[1]
LEFT JOIN products p
    ON f.productid IS NOT DISTINCT FROM p.productid AND p.row_label[1] <= f.row_label[1]

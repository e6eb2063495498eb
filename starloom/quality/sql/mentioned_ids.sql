-- Every non-null master id that a sale names, and whether a master row has it.
SELECT * FROM (
    SELECT
        'transaction_customer' AS mention, customerid AS id, transactionid AS sale,
        customerid IN (SELECT customerid FROM retail_customers) AS known
    FROM retail_transactions
    UNION ALL
    SELECT
        'transaction_product', productid, transactionid,
        productid IN (SELECT productid FROM retail_products)
    FROM retail_transactions
    UNION ALL
    SELECT 'cart_user', userid::VARCHAR, id::VARCHAR, userid IN (SELECT id FROM shop_users)
    FROM shop_carts
    UNION ALL
    SELECT
        'cart_product', productid::VARCHAR, id::VARCHAR, productid IN (SELECT id FROM shop_products)
    FROM clean_cart_lines
)
WHERE id IS NOT NULL

WITH RECURSIVE account_rows AS (
    SELECT 'retail:' || customerid AS account, email, phone FROM retail_customers
    UNION ALL
    SELECT 'shop:' || id, email, phone FROM shop_users
), contacts AS (
    SELECT account, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM account_rows
    UNION
    SELECT account, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    FROM account_rows
), reach AS (
    SELECT DISTINCT account, account AS other FROM account_rows WHERE account IS NOT NULL
    UNION
    SELECT r.account, b.account
    FROM reach r
    JOIN contacts a ON a.account = r.other
    JOIN contacts b ON b.contact = a.contact
)
SELECT account, min(other) AS cluster_id, count(other) AS cluster_size FROM reach GROUP BY account

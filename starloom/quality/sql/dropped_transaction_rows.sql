WITH kept AS (
    SELECT * FROM retail_transactions
    QUALIFY row_label = min(row_label) OVER (PARTITION BY transactionid)
)
SELECT
    t.row_label, t.transactionid AS transaction_id, k.row_label AS kept_row_label,
    concat_ws(
        ',',
        if(t.customerid IS DISTINCT FROM k.customerid, 'customerid', NULL),
        if(t.productid IS DISTINCT FROM k.productid, 'productid', NULL),
        if(t.timestamp IS DISTINCT FROM k.timestamp, 'timestamp', NULL),
        if(t.quantity IS DISTINCT FROM k.quantity, 'quantity', NULL)
    ) AS differences,
    if(differences = '', 'resend', 'conflict') AS kind
FROM retail_transactions t
JOIN kept k ON t.transactionid IS NOT DISTINCT FROM k.transactionid AND t.row_label != k.row_label

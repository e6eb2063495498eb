-- The non-empty lines after the headers, with their typed values and any reason to reject them.
WITH bound AS (
    SELECT
        *,
        cells[list_position(header, 'TransactionID')] AS transaction_id,
        cells[list_position(header, 'CustomerID')] AS customer_id,
        cells[list_position(header, 'ProductID')] AS product_id,
        cells[list_position(header, 'Timestamp')] AS moment,
        cells[list_position(header, 'Quantity')] AS units,
        CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(moment AS TIMESTAMP) END AS transaction_time,
        CASE WHEN regexp_full_match(units, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND try_cast(units AS DECIMAL(38, 19)) % 1 = 0
        THEN try_cast(try_cast(units AS DECIMAL(38, 19)) AS BIGINT) END AS quantity
    FROM csv_lines
    WHERE line_number > 1 AND line != ''
)
SELECT
    *,
    CASE
        WHEN NOT fits_header THEN 'shape'
        WHEN moment IS NOT NULL AND transaction_time IS NULL THEN 'timestamp'
        WHEN units IS NOT NULL AND quantity IS NULL THEN 'quantity'
    END AS reason
FROM bound

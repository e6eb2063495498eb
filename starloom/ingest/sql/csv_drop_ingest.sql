SELECT line_id, file_name, transaction_id, customer_id, product_id, transaction_time, quantity
FROM classified_csv_lines
WHERE reason IS NULL

SELECT * FROM shop_combined_staging WHERE product_id IS NOT NULL AND customer_id IS NOT NULL

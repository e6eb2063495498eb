SELECT DISTINCT sales_id, product_id FROM sale_lines

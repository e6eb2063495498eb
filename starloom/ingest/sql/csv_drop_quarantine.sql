SELECT
    line_id, file_name, line_number, reason,
    CASE reason WHEN 'timestamp' THEN moment WHEN 'quantity' THEN units END AS bad_value, line
FROM classified_csv_lines
WHERE reason IS NOT NULL

WITH header_fields AS (
    SELECT file_name, generate_subscripts(header, 1) - 1 AS position, unnest(header) AS column_name
    FROM csv_lines
    WHERE line_number = 1
), line_fields AS (
    SELECT file_name, line_id, generate_subscripts(cells, 1) - 1 AS position, unnest(cells) AS cell
    FROM csv_lines
    WHERE line_number > 1 AND fits_header
)
SELECT
    file_name, position, column_name,
    count(cell) AS value_count, count(line_id) - count(cell) AS null_count,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
            AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'float'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM header_fields
LEFT JOIN line_fields USING (file_name, position)
WHERE position > 0
GROUP BY file_name, position, column_name

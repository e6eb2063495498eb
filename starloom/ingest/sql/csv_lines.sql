-- Every CSV line with its fields, null if it is empty or broken, and its file's header.
WITH split AS (
    SELECT
        *,
        CASE WHEN line != ''
            AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM retail_drop_lines
)
SELECT
    line_id, file_name, line,
    list_transform(fields, lambda field: if(field IN ('', 'NA', 'N/A'), NULL, field)) AS cells,
    row_number() OVER in_file AS line_number,
    first_value(fields) OVER in_file AS header,
    coalesce(len(fields) = len(header), false) AS fits_header
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)

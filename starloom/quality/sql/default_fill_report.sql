WITH cells AS (
    SELECT
        column_name, cell,
        column_name LIKE 'geolocation%' AS is_coordinate,
        regexp_matches(column_name, '_id$|^(price|rate|count|quantity|month|year|number)$')
            AS is_number,
        regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_decimal
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_combined_staging)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name, count(*) AS row_count, count(*) - count(cell) AS missing,
    count(*) FILTER (is_coordinate AND NOT is_decimal) AS unreadable,
    if(column_name = 'date', 0, missing + unreadable) AS filled,
    count(*) FILTER (
        if(is_number OR is_coordinate, is_decimal AND try_cast(cell AS DOUBLE) = 0, cell = 'NA')
    ) AS like_default
FROM cells
GROUP BY column_name

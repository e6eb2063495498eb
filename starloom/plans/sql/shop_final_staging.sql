WITH tidy AS (
    SELECT
        coalesce(COLUMNS('^(title|description|category|image|email|username|city|zipcode)$'), 'NA'),
        coalesce(COLUMNS('_id$|^(price|rate|count|quantity|month|year|number)$'), 0),
        array_to_string(list_transform(
            regexp_extract_all(
                coalesce(COLUMNS('^(firstname|lastname|street)$'), 'NA'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
            ),
            lambda run: upper(run[1]) || lower(run[2:])
        ), ''),
        coalesce(try_cast(regexp_extract(
            COLUMNS('^geolocation_'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE), 0),
        date
    FROM shop_combined_staging
)
SELECT DISTINCT
    product_id, title AS product_name, description, category, price, image, rate AS rating, count,
    sales_id, quantity, date AS sale_date, month, year,
    customer_id, firstname AS first_name, lastname AS last_name, email, '***Masked***' AS phone,
    username, '***Masked***' AS password, city, street, number, zipcode,
    geolocation_lat AS latitude, geolocation_long AS longitude
FROM tidy

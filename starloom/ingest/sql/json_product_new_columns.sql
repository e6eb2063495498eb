WITH records AS (
    SELECT
        line_id, record,
        trim(record ->> 'id') AS id_text, trim(record ->> '$.rating.count') AS count_text
    FROM classified_json_lines
    WHERE feed = 'products' AND kind = 'record'
)
SELECT * FROM clean_products
UNION ALL BY NAME
SELECT
    CASE WHEN regexp_full_match(id_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND try_cast(id_text AS DECIMAL(38, 19)) % 1 = 0
    THEN try_cast(try_cast(id_text AS DECIMAL(38, 19)) AS BIGINT) END AS id,
    record ->> 'title' AS title,
    try_cast(regexp_extract(
        record ->> 'price', '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE) AS price,
    record ->> 'description' AS description,
    record ->> 'category' AS category,
    record ->> 'image' AS image,
    try_cast(regexp_extract(
        record ->> '$.rating.rate', '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE) AS rate,
    CASE WHEN regexp_full_match(count_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND try_cast(count_text AS DECIMAL(38, 19)) % 1 = 0
    THEN try_cast(try_cast(count_text AS DECIMAL(38, 19)) AS BIGINT) END AS count,
    line_id,
    record ->> 'brand' AS brand,
    try_cast(regexp_extract(
        record ->> 'weight', '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE) AS weight,
    CASE WHEN json_type(record, 'discontinued') = 'BOOLEAN'
    THEN (record ->> 'discontinued') = 'true' END AS discontinued
FROM records

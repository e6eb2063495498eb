WITH records AS (
    SELECT
        line_id, record,
        trim(record ->> 'id') AS id_text, trim(record ->> '$.address.number') AS number_text,
        record ->> '$.name.firstname' AS first_name, record ->> '$.name.lastname' AS last_name,
        record ->> '$.address.street' AS street
    FROM classified_json_lines
    WHERE feed = 'users' AND kind = 'record'
), typed AS (
    SELECT
        line_id, record,
        CASE WHEN regexp_full_match(id_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND try_cast(id_text AS DECIMAL(38, 19)) % 1 = 0
        THEN try_cast(try_cast(id_text AS DECIMAL(38, 19)) AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(number_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND try_cast(number_text AS DECIMAL(38, 19)) % 1 = 0
        THEN try_cast(try_cast(number_text AS DECIMAL(38, 19)) AS BIGINT) END AS number,
        try_cast(regexp_extract(
            record ->> '$.address.geolocation.lat',
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS latitude,
        try_cast(regexp_extract(
            record ->> '$.address.geolocation.long',
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS longitude,
        array_to_string(list_transform(
            regexp_extract_all(
                coalesce(COLUMNS('^(first_name|last_name|street)$'), 'NA'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
            ),
            lambda run: upper(run[1]) || lower(run[2:])
        ), '')
    FROM records
)
SELECT
    line_id, coalesce(customer_id, 0) AS customer_id, first_name, last_name,
    coalesce(record ->> 'email', 'NA') AS email, coalesce(record ->> 'username', 'NA') AS username,
    '***Masked***' AS password, '***Masked***' AS phone,
    coalesce(record ->> '$.address.city', 'NA') AS city, street, coalesce(number, 0) AS number,
    coalesce(record ->> '$.address.zipcode', 'NA') AS zipcode,
    coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
    coalesce(json_extract(record, 'newsletter')::VARCHAR = 'true', false) AS newsletter
FROM typed

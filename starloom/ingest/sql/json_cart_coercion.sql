WITH carts AS (
    SELECT
        line_id, record, json_extract(record, '$.products[*]') AS items,
        regexp_extract(
            record ->> 'date',
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?$'
        ) AS iso,
        CASE WHEN regexp_matches(iso, '[+-]\d\d:\d\d$')
            THEN make_timestamp(epoch_us(try_cast(iso AS TIMESTAMPTZ)))
            ELSE try_cast(iso AS TIMESTAMP)
        END::DATE AS date
    FROM classified_json_lines
    WHERE feed = 'carts' AND kind = 'record'
), texts AS (
    SELECT
        line_id, item_number, date,
        trim(record ->> 'id') AS id, trim(record ->> 'userId') AS userid,
        trim(items[item_number] ->> 'productId') AS productid,
        trim(items[item_number] ->> 'quantity') AS quantity
    FROM carts, unnest(if(len(items) > 0, range(1, len(items) + 1), [0])) numbers(item_number)
)
SELECT
    line_id, item_number,
    CASE WHEN regexp_full_match(
        COLUMNS('^(id|userid|productid|quantity)$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    ) AND try_cast(COLUMNS('^(id|userid|productid|quantity)$') AS DECIMAL(38, 19)) % 1 = 0
    THEN try_cast(COLUMNS('^(id|userid|productid|quantity)$') AS BIGINT) END,
    date, month(date) AS month, year(date) AS year
FROM texts

SELECT
    id, userid, day AS date, item.productid AS productid, item.quantity AS quantity,
    month(day) AS month, year(day) AS year
FROM (
    SELECT
        id, userid,
        CASE WHEN regexp_matches(date, '[+-]\d\d:\d\d$')
            THEN make_timestamp(epoch_us(date::TIMESTAMPTZ))
            ELSE date::TIMESTAMP
        END::DATE AS day,
        unnest(if(len(products) > 0, products, [NULL])) AS item
    FROM shop_carts
)

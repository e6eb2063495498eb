-- The exported transactions with their time in UTC.
SELECT
    *,
    CASE WHEN regexp_matches(timestamp, '[+-]\d\d:\d\d$')
        THEN make_timestamp(epoch_us(timestamp::TIMESTAMPTZ))
        ELSE timestamp::TIMESTAMP
    END AS transaction_time
FROM retail_transactions

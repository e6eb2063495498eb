WITH facts AS (
    SELECT
        *, line_id IS NULL AS was_stored,
        row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC NULLS LAST) = 1 AS wins
    FROM (
        SELECT * FROM linked_transactions WHERE loaded
        UNION ALL BY NAME
        SELECT * FROM linked_drop_lines WHERE transaction_id IS NOT NULL
    )
)
SELECT
    date_trunc('month', transaction_time)::DATE AS month_start,
    count(*) FILTER (was_stored) AS facts_before,
    count(*) FILTER (NOT wins) AS rows_out,
    count(*) FILTER (NOT was_stored) AS rows_in,
    count(*) FILTER (wins) AS facts_after,
    coalesce(sum(quantity) FILTER (wins), 0)::BIGINT AS quantity,
    coalesce(sum(sales) FILTER (wins), 0) AS sales
FROM facts
WHERE was_stored OR wins
GROUP BY month_start

WITH marked AS (
    SELECT
        epoch_us(transaction_time) AS moment,
        max(moment) OVER (ORDER BY row_label) AS mark
    FROM timed_transactions
    WHERE timestamp IS NOT NULL
), histogram AS (
    SELECT (mark - moment) // 86400000000 AS days_late, count(*) AS row_count
    FROM marked
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (ORDER BY days_late) / sum(row_count) OVER () AS cumulative_share
FROM histogram

SELECT
    mention AS reference_name, id AS missing_id,
    count(*) AS occurrences, count(DISTINCT sale) AS sales_affected
FROM mentioned_ids
WHERE known IS NOT TRUE
GROUP BY ALL

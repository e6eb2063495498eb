WITH runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS run
    FROM placed_words QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS starts_repeat
    FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), marked AS (
    SELECT doc_id, place, word, count(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING
    ) > 0 AS removed
    FROM placed_words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id

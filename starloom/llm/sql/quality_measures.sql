WITH runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM placed_words QUALIFY place + 7 <= n_words
), repeats AS (
    SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM repeats)
    GROUP BY doc_id
), lined AS (
    SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)

-- Every JSON line with its kind, and its parsed value if it is a record.
WITH parsed AS (
    SELECT *, if(json_valid(line), line, NULL)::JSON AS document FROM shop_json_lines
), with_repeated_key AS (
    SELECT DISTINCT line_id, true AS repeats_key
    FROM parsed, json_tree(document) node
    GROUP BY line_id, node.parent, node.key
    HAVING count(*) > 1
)
SELECT
    line_id, feed, object_name,
    CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
        WHEN document IS NULL OR repeats_key THEN 'malformed'
        WHEN json_type(document) = 'OBJECT' THEN 'record'
        ELSE 'non_object'
    END AS kind,
    if(kind = 'record', document, NULL) AS record
FROM parsed
LEFT JOIN with_repeated_key USING (line_id)

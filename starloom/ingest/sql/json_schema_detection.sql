WITH nodes AS (
    SELECT
        feed, replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE node.type
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float'
            ELSE lower(node.type)
        END AS value_kind
    FROM classified_json_lines, json_tree(record) node
    WHERE node.parent IS NOT NULL
)
SELECT
    feed, path, count(value_kind) AS value_count, count(*) - count(value_kind) AS null_count,
    coalesce(string_agg(DISTINCT value_kind, ',' ORDER BY value_kind), '') AS kinds,
    CASE
        WHEN count(DISTINCT value_kind) = 1 THEN kinds
        WHEN kinds = 'float,integer' THEN 'float'
        ELSE 'string'
    END AS detected_type
FROM nodes
GROUP BY feed, path

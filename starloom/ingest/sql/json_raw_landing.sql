SELECT
    feed, object_name, count(*) AS line_count,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'non_object') AS non_object_lines,
    count(*) FILTER (kind = 'record') AS records,
    min(line_id) FILTER (kind IN ('malformed', 'non_object')) AS first_bad_line_id
FROM classified_json_lines
GROUP BY ALL

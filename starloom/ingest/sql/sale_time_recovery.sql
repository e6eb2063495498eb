WITH examined AS (
    SELECT 'retail' AS source, line_id, moment AS raw_text, units IS NULL OR quantity IS NOT NULL AS fit
    FROM classified_csv_lines WHERE reason = 'timestamp'
    UNION ALL
    SELECT 'shop', line_id, record ->> 'date', true FROM classified_json_lines
    WHERE json_type(record, '$.date') = 'VARCHAR'
        AND line_id IN (SELECT line_id FROM json_cart_coercion WHERE date IS NULL)
), formats(place, time_format) AS (
    VALUES (1, 'yyyy-MM-dd HH:mm'), (2, 'MM/dd/yyyy HH:mm'), (3, 'dd/MM/yyyy HH:mm'), (4, 'dd.MM.yyyy')
), winners AS (
    SELECT source, line_id, time_format, [
        try_strptime(raw_text, '%Y-%m-%d %H:%M'), try_strptime(raw_text, '%m/%d/%Y %H:%M'),
        try_strptime(raw_text, '%d/%m/%Y %H:%M'), try_strptime(raw_text, '%d.%m.%Y')
    ][place] AS sale_time
    FROM examined, formats
    WHERE sale_time IS NOT NULL AND NOT contains(raw_text, ' 24:')
        AND regexp_replace(raw_text, '[0-9]', '9', 'g') = regexp_replace(time_format, '\w', '9', 'g')
    QUALIFY row_number() OVER (PARTITION BY source, line_id ORDER BY place) = 1
)
SELECT source, line_id, raw_text, time_format, sale_time, fit AND sale_time IS NOT NULL AS recovered
FROM examined LEFT JOIN winners USING (source, line_id)

-- The records of the fit files of a delivery, and one row for each refused file.
WITH cut AS (
    SELECT file_id, feed, list_filter(regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(10),
        '(?s)((?:(?:"(?:[^"]|"")*"|(?:[^",\n][^,\n]*?)??),)*(?:"(?:[^"]|"")*"|(?:[^",\n][^,\n]*?)??)|.+)\r?\n', 1
    ), lambda record: record != '') AS records
    FROM retail_delivery_files
), records AS (
    SELECT file_id, feed, generate_subscripts(records, 1) - 1 AS record_number, unnest(records) AS record
    FROM cut
), split AS (
    SELECT *,
        CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|([^",\n][^,\n]*)?),)+')
        THEN list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|(?:[^",][^,]*)?),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM records
), headers AS (
    SELECT
        f.file_id, f.feed, list_transform(fields[2:], lambda name: lower(name)) AS names,
        string_split(CASE f.feed
            WHEN 'customers' THEN 'customerid firstname lastname email phone address city country age gender'
            WHEN 'products' THEN 'productid productname category price'
            WHEN 'transactions' THEN 'transactionid customerid productid timestamp quantity'
        END, ' ') AS needed
    FROM retail_delivery_files f
    LEFT JOIN split s ON s.file_id = f.file_id AND record_number = 0
), cells AS (
    SELECT
        file_id, record_number, needed, unnest(['row_label'] || names) AS name,
        unnest(list_transform(fields, lambda field: if(field IN ('', 'NA', 'N/A'), NULL, field))) AS cell,
        coalesce(len(fields) = len(names) + 1, false) AS fits_header
    FROM split JOIN headers USING (file_id)
    WHERE record_number > 0
), bound AS (
    SELECT
        file_id, record_number, bool_and(fits_header) AS fits_header,
        json_group_object(coalesce(name, ''), if(name = 'row_label' OR name IN needed, cell, NULL)) AS row,
        bool_or(name IN needed AND cell IS NOT NULL AND NOT coalesce(CASE
            WHEN name IN ('age', 'quantity', 'price')
            THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND (
                name = 'price' OR try_cast(cell AS DECIMAL(38, 19)) = try_cast(cell AS BIGINT)
            )
            WHEN name = 'timestamp' THEN try_cast(cell AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
                cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
            )
            ELSE true
        END, false)) AS unreadable
    FROM cells
    GROUP BY file_id, record_number
), verdicts AS (
    SELECT file_id, feed, CASE
        WHEN NOT coalesce(list_sort(list_filter(names, lambda n: n IN needed)) = list_sort(needed), false)
        THEN 'header'
        WHEN NOT bool_and(fits_header) THEN 'shape'
        WHEN bool_or(unreadable) THEN 'value'
    END AS reason
    FROM headers LEFT JOIN bound USING (file_id)
    GROUP BY file_id, feed, names, needed
)
SELECT
    v.file_id, record_number, feed, reason, row ->> 'row_label' AS row_label,
    row ->> 'customerid' AS customerid, row ->> 'firstname' AS firstname,
    row ->> 'lastname' AS lastname, row ->> 'email' AS email, row ->> 'phone' AS phone,
    row ->> 'address' AS address, row ->> 'city' AS city, row ->> 'country' AS country,
    try_cast(row ->> 'age' AS BIGINT) AS age, row ->> 'gender' AS gender,
    row ->> 'productid' AS productid, row ->> 'productname' AS productname,
    row ->> 'category' AS category, try_cast(row ->> 'price' AS DOUBLE) AS price,
    row ->> 'transactionid' AS transactionid, row ->> 'timestamp' AS timestamp,
    try_cast(row ->> 'quantity' AS BIGINT) AS quantity
FROM verdicts v LEFT JOIN bound b ON b.file_id = v.file_id AND reason IS NULL
WHERE reason IS NOT NULL OR record_number IS NOT NULL

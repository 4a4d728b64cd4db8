WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM order_file_lines
), headers AS (
    SELECT file_name,
        [lower(regexp_replace(regexp_replace(name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '[\s\pZ-]+', '_', 'g'))
            FOR name IN fields] AS names
    FROM split WHERE is_header
), records AS (
    SELECT file_name, line_no, len(fields) <= len(names) AS accepted,
        [if(accepted, fields[list_position(names, name)], NULL) FOR name IN [
            'order_id', 'customer_id', 'order_date', 'expected_delivery_date', 'actual_delivery_date', 'carrier_id',
            'warehouse_id', 'region', 'country', 'order_status', 'shipping_cost', 'order_value', 'priority_level']] AS v,
        [try_cast(regexp_extract(x, '^\d{4}-\d\d-\d\d$') AS DATE) FOR x IN v] AS dates,
        [try_cast(regexp_extract(x, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) FOR x IN v] AS numbers
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
)
SELECT file_name, line_no, accepted, v[1] AS order_id, v[2] AS customer_id,
    dates[3] AS order_date,
    dates[4] AS expected_delivery_date,
    dates[5] AS actual_delivery_date,
    v[6] AS carrier_id, v[7] AS warehouse_id, v[8] AS region, v[9] AS country, v[10] AS order_status,
    numbers[11] AS shipping_cost,
    numbers[12] AS order_value,
    v[13] AS priority_level
FROM records

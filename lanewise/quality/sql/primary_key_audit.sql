WITH records AS (
    SELECT 'raw_orders' AS table_name, source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)] AS record
    FROM raw_orders
    UNION ALL SELECT 'raw_order_lines', source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)]
    FROM raw_order_lines
    UNION ALL SELECT 'raw_customers', source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)]
    FROM raw_customers
    UNION ALL SELECT 'raw_products', source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)]
    FROM raw_products
    UNION ALL SELECT 'raw_carriers', source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)]
    FROM raw_carriers
    UNION ALL SELECT 'raw_warehouses', source_row, [unpack(COLUMNS(* EXCLUDE (source_row))::VARCHAR)]
    FROM raw_warehouses
)
SELECT table_name, record[1] AS key_value, count(*) AS copies, count(DISTINCT record) AS versions,
    min(source_row) AS first_source_row
FROM records
GROUP BY 1, 2
HAVING copies > 1 OR key_value IS NULL

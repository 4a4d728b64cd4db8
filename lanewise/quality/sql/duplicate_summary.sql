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
), counts AS (
    SELECT table_name, count(record) AS total_rows, count(DISTINCT record[1:1]) AS ids, count(DISTINCT record) AS versions
    FROM unnest(['raw_orders', 'raw_order_lines', 'raw_customers', 'raw_products', 'raw_carriers', 'raw_warehouses'])
        AS extracts(table_name)
    LEFT JOIN records USING (table_name)
    GROUP BY 1
)
SELECT *, round((100 * duplicates / nullif(total_rows, 0))::DECIMAL(38, 10), 3)::DOUBLE AS duplicate_pct
FROM (
    SELECT table_name, unnest(['id', 'record']) AS basis, total_rows, total_rows - unnest([ids, versions]) AS duplicates
    FROM counts
)

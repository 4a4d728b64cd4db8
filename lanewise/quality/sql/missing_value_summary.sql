WITH filled AS (
    SELECT 'raw_orders' AS table_name, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_order_lines' AS table_name, count(COLUMNS(*)) FROM raw_order_lines
    UNION ALL BY NAME SELECT 'raw_customers' AS table_name, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS table_name, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME SELECT 'raw_carriers' AS table_name, count(COLUMNS(*)) FROM raw_carriers
    UNION ALL BY NAME SELECT 'raw_warehouses' AS table_name, count(COLUMNS(*)) FROM raw_warehouses
)
SELECT table_name, name AS column_name, source_row - value AS missing_count,
    round((100 * missing_count / source_row)::DECIMAL(38, 10), 2)::DOUBLE AS missing_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, source_row)))
WHERE value < source_row

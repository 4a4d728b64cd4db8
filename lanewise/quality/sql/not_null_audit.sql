WITH filled AS (
    SELECT 'dim_customer' AS table_name, count(*) AS checked_rows, count(COLUMNS(* EXCLUDE (customer_id))) FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, count(*) AS checked_rows, count(COLUMNS('name|category')) FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_carrier' AS table_name, count(*) AS checked_rows, count(COLUMNS(* EXCLUDE (carrier_id))) FROM dim_carrier
    UNION ALL BY NAME
    SELECT 'dim_warehouse' AS table_name, count(*) AS checked_rows, count(COLUMNS(* EXCLUDE (warehouse_id)))
    FROM dim_warehouse
    UNION ALL BY NAME
    SELECT 'fact_orders' AS table_name, count(*) AS checked_rows, count(COLUMNS([
        'order_date', 'order_year', 'order_month', 'order_quarter', 'order_year_month', 'region', 'country', 'order_status',
        'priority_level', 'order_value', 'shipping_cost', 'delay_days', 'is_late', 'lead_time_days']))
    FROM deliveries
)
SELECT table_name, name AS column_name, checked_rows, checked_rows - value AS null_rows, null_rows = 0 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, checked_rows)))

SELECT 'dim_date' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', 'table', count(*) FROM dim_product
UNION ALL SELECT 'dim_carrier', 'table', count(*) FROM dim_carrier
UNION ALL SELECT 'dim_warehouse', 'table', count(*) FROM dim_warehouse
UNION ALL SELECT 'fact_orders', 'table', count(*) FROM clean
UNION ALL SELECT 'v_kpi_global', 'view', 1
UNION ALL SELECT 'v_kpi_by_carrier', 'view', count(*) FROM (SELECT DISTINCT carrier_id FROM clean)
UNION ALL SELECT 'v_kpi_by_warehouse', 'view', count(*) FROM (SELECT DISTINCT warehouse_id FROM clean)
UNION ALL SELECT 'v_kpi_by_region', 'view', count(*) FROM (SELECT DISTINCT region, country FROM clean)
UNION ALL SELECT 'v_kpi_monthly', 'view', count(DISTINCT order_year_month) FROM deliveries
UNION ALL SELECT 'v_kpi_by_priority', 'view', count(DISTINCT priority_level) FROM clean
UNION ALL SELECT 'v_delay_distribution', 'view', count(DISTINCT delay_bucket) FROM deliveries WHERE is_late = 1
UNION ALL SELECT 'v_powerbi_main', 'view', count(*) FROM clean

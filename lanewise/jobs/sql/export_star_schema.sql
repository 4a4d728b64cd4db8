SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_carrier', count(*) FROM dim_carrier
UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
UNION ALL SELECT unnest(['fact_orders', 'analytics']), count(*) FROM clean

WITH cells AS (
    SELECT 'dim_date' AS table_name, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM dim_date
    UNION ALL SELECT 'dim_customer', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_customer
    UNION ALL SELECT 'dim_product', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_product
    UNION ALL SELECT 'dim_carrier', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_carrier
    UNION ALL SELECT 'dim_warehouse', [unpack(COLUMNS(*)::VARCHAR)] FROM dim_warehouse
    UNION ALL SELECT 'fact_orders', [unpack(COLUMNS(*)::VARCHAR)] FROM fact
    UNION ALL SELECT 'analytics', [unpack(COLUMNS(*)::VARCHAR)] FROM analytics
)
SELECT table_name, count(cells) AS row_count, column_count, count(DISTINCT cells[1]) AS distinct_keys,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (VALUES ('dim_date', 14), ('dim_customer', 5), ('dim_product', 6), ('dim_carrier', 4), ('dim_warehouse', 5),
    ('fact_orders', 30), ('analytics', 43)) AS declared(table_name, column_count)
LEFT JOIN cells USING (table_name)
GROUP BY ALL

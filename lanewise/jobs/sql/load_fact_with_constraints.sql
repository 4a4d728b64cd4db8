WITH checked AS (
    SELECT order_id, concat_ws(',',
        if(actual_date_key NOT BETWEEN 20220101 AND 20241231, 'actual_date_key', NULL),
        if(c.carrier_id IS NULL, 'carrier_id', NULL),
        if(f.country IS NULL, 'country', NULL),
        if(f.customer_id IS DISTINCT FROM u.customer_id, 'customer_id', NULL),
        if(expected_date_key NOT BETWEEN 20220101 AND 20241231, 'expected_date_key', NULL),
        if(main_product_id IS DISTINCT FROM p.product_id, 'main_product_id', NULL),
        if(order_date_key NOT BETWEEN 20220101 AND 20241231, 'order_date_key', NULL),
        if(f.region IS NULL, 'region', NULL),
        if(f.warehouse_id IS DISTINCT FROM w.warehouse_id, 'warehouse_id', NULL)) AS failed
    FROM fact f
    LEFT JOIN dim_carrier c ON c.carrier_id = f.carrier_id
    LEFT JOIN dim_customer u ON u.customer_id = f.customer_id
    LEFT JOIN dim_product p ON p.product_id = f.main_product_id
    LEFT JOIN dim_warehouse w ON w.warehouse_id = f.warehouse_id
)
SELECT order_id, failed = '' AS loaded, nullif(failed, '') AS violations FROM checked

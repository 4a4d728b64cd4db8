WITH keys AS (
    SELECT unnest(['customer_id', 'carrier_id', 'warehouse_id', 'main_product_id',
            'order_date_key', 'expected_date_key', 'actual_date_key']) AS foreign_key,
        unnest([customer_id, carrier_id, warehouse_id, main_product_id,
            order_date_key::VARCHAR, expected_date_key::VARCHAR, actual_date_key::VARCHAR]) AS key,
        unnest([
            customer_id IN (SELECT customer_id FROM raw_customers),
            carrier_id IN (SELECT carrier_id FROM raw_carriers),
            warehouse_id IN (SELECT warehouse_id FROM raw_warehouses),
            main_product_id IN (SELECT product_id FROM raw_products),
            order_date_key BETWEEN 20220101 AND 20241231,
            expected_date_key BETWEEN 20220101 AND 20241231,
            actual_date_key BETWEEN 20220101 AND 20241231]) AS found
    FROM (SELECT 1) LEFT JOIN fact ON true
)
SELECT foreign_key, count(key) AS checked_rows, count(key) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_keys
FROM keys
GROUP BY 1

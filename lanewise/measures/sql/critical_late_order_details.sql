SELECT order_id, order_date, o.country, o.region, carrier_name, warehouse_name, priority_level, delay_days,
    order_value::DOUBLE AS order_value, order_status
FROM deliveries o LEFT JOIN dim_carrier USING (carrier_id) LEFT JOIN dim_warehouse USING (warehouse_id)
WHERE is_late = 1 AND priority_level = 'Critical'

SELECT carrier_id, warehouse_id, priority_level, main_category, order_quarter,
    count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders, 100 * avg(is_late) AS late_rate_pct,
    avg(is_late) / (SELECT nullif(avg(is_late), 0) FROM deliveries) AS lift
FROM analytics
GROUP BY CUBE (carrier_id, warehouse_id, priority_level, main_category, order_quarter)
HAVING total_orders >= 30
    AND late_orders > 0
    AND 2 * late_orders * (SELECT count(*) FROM deliveries) >= 3 * total_orders * (SELECT sum(is_late) FROM deliveries)
    AND list_count([carrier_id, warehouse_id, priority_level, main_category, order_quarter::VARCHAR]) BETWEEN 1 AND 3
    AND list_count([carrier_id, warehouse_id, priority_level, main_category, order_quarter::VARCHAR])
        = 5 - bit_count(grouping(carrier_id, warehouse_id, priority_level, main_category, order_quarter))

SELECT ['warehouse', 'country', 'region', 'all'][bit_count(grouping(region, country, warehouse_id)) + 1] AS grain,
    region, country, warehouse_id, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    sum(order_value)::DOUBLE AS total_revenue, 100 * avg(is_late) AS late_rate_pct,
    avg(lead_time_days) AS avg_lead_time_days, avg(shipping_cost) AS avg_shipping_cost
FROM deliveries
GROUP BY ROLLUP (region, country, warehouse_id)
HAVING total_orders > 0

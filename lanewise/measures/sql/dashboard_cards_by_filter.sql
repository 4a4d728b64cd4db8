SELECT filter_set, count(order_id) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
    coalesce(100 * sum(1 - is_late) / total_orders, 0) AS on_time_rate_pct,
    if(total_revenue = 0, 0, 100 * sum(shipping_cost) / total_revenue) AS shipping_ratio_pct,
    avg(lead_time_days) AS avg_lead_time_days,
    if(on_time_rate_pct < 75, 'red', if(on_time_rate_pct < 85, 'orange', 'green')) AS on_time_light,
    5 * late_orders > total_orders AS late_alert,
    CASE WHEN total_revenue < 1e3 THEN round(coalesce(sum(order_value), 0)) || ' €'
        WHEN total_revenue < 1e6 THEN round(sum(order_value) * 0.001, 1) || 'K €'
        ELSE round(sum(order_value) * 0.000001, 1) || 'M €'
    END AS revenue_text,
    if(count(DISTINCT carrier_name) = 1, max(carrier_name), 'All Carriers') AS selected_carrier,
    if(count(DISTINCT warehouse_name) = 1, max(warehouse_name), 'All Warehouses') AS selected_warehouse,
    if(count(DISTINCT region) = 1, max(region), 'All Regions') AS selected_region
FROM saved_sets LEFT JOIN orders_in_sets USING (filter_set)
GROUP BY 1

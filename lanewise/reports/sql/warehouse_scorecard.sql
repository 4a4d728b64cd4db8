SELECT warehouse_id, warehouse_name, w.country, count(order_id) AS total_orders,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue, coalesce(100 * avg(is_late), 0) AS late_rate_pct,
    avg(shipping_cost) AS avg_shipping_cost, avg(lead_time_days) AS avg_lead_time_days,
    avg_lead_time_days - (SELECT avg(lead_time_days) FROM deliveries) AS lead_time_vs_avg,
    (dense_rank() OVER (ORDER BY total_orders DESC))::INT AS rank_by_volume
FROM dim_warehouse w LEFT JOIN deliveries USING (warehouse_id)
WHERE warehouse_id IS NOT NULL
GROUP BY 1, 2, 3

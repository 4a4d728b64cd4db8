SELECT warehouse_id, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    sum(shipping_cost)::DOUBLE AS total_shipping_cost,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
    count(*) FILTER (is_late = 1) AS late_orders, coalesce(sum(total_items), 0)::BIGINT AS total_items,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    warehouse_name, city, w.region, w.country
FROM fact LEFT JOIN dim_warehouse w USING (warehouse_id)
WHERE warehouse_id IS NOT NULL
GROUP BY ALL

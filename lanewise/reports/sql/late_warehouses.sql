SELECT warehouse_name, city, w.country, count(*) AS total_orders,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_days
FROM deliveries JOIN dim_warehouse w USING (warehouse_id)
GROUP BY 1, 2, 3
HAVING total_orders > 100

SELECT order_year_month, warehouse_id, warehouse_name, count(*) AS total_orders,
    count(*) FILTER (is_late = 1) AS late_orders, 100 * late_orders / total_orders AS late_rate_pct,
    (rank() OVER (PARTITION BY order_year_month ORDER BY late_rate_pct DESC))::INT AS late_rank
FROM deliveries LEFT JOIN dim_warehouse USING (warehouse_id)
WHERE warehouse_id IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY late_rank <= 5

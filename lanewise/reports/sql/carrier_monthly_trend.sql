SELECT carrier_name, order_year_month, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    100 * avg(is_late) AS late_rate_pct
FROM deliveries JOIN dim_carrier USING (carrier_id)
GROUP BY ALL

WITH years AS (
    SELECT order_year, sum(order_value) AS year_revenue, 100 * avg(is_late) AS year_rate FROM deliveries GROUP BY 1
)
SELECT order_year, carrier_id, carrier_name, carrier_type, service_level, count(order_id) AS total_orders,
    coalesce(100 * sum(is_late) / total_orders, 0) AS late_rate_pct,
    avg(lead_time_days) AS avg_lead_time_days, avg(shipping_cost) AS avg_shipping_cost,
    avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late,
    coalesce(100 * sum(order_value) / nullif(year_revenue, 0), 0) AS revenue_share_pct,
    late_rate_pct - year_rate AS late_rate_vs_avg,
    (dense_rank() OVER (PARTITION BY order_year ORDER BY late_rate_pct))::INT AS late_rate_rank,
    if(late_rate_pct >= 25, 'CRITICAL', if(late_rate_pct >= 15, 'WARNING', 'NORMAL')) AS late_rate_status,
    if(late_rate_pct >= 25, '#C0392B', if(late_rate_pct >= 15, '#E67E22', '#27AE60')) AS late_rate_color,
    'Carrier: ' || carrier_name || chr(10) || 'Late Rate: ' || round(late_rate_pct::DECIMAL(38, 10), 1) || '%'
        || chr(10) || 'Avg Lead Time: ' || round(avg_lead_time_days::DECIMAL(38, 10), 1) || ' days' AS summary
FROM years
JOIN dim_carrier ON carrier_id IS NOT NULL
LEFT JOIN deliveries USING (order_year, carrier_id)
GROUP BY 1, 2, 3, 4, 5, year_revenue, year_rate

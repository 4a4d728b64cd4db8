SELECT saved_view, count(order_id) AS total_orders,
    count(*) FILTER (is_late = 1 AND priority_level = 'Critical') AS critical_late_orders,
    coalesce(sum(order_value * is_late), 0)::DOUBLE AS late_revenue,
    coalesce(100 * sum(is_late) / total_orders, 0) AS late_rate_pct, max(delay_days) AS max_delay_days,
    avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late,
    if(late_rate_pct >= 25, 'CRITICAL', if(late_rate_pct >= 15, 'WARNING', 'NORMAL')) AS late_rate_status
FROM unnest(['all', 'europe_only', 'critical_late', 'year_2024']) AS views(saved_view)
LEFT JOIN deliveries ON CASE saved_view
    WHEN 'europe_only' THEN region = 'Europe'
    WHEN 'critical_late' THEN is_late = 1 AND priority_level = 'Critical'
    WHEN 'year_2024' THEN order_year = 2024
    ELSE true END
GROUP BY 1

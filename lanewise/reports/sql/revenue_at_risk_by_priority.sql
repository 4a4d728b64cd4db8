SELECT priority_level, count(*) AS total_orders, count(*) FILTER (is_late = 1) AS late_orders,
    round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay_days,
    max(delay_days) FILTER (is_late = 1) AS max_delay_days,
    sum(order_value)::DOUBLE AS total_revenue, sum(order_value * is_late)::DOUBLE AS late_revenue,
    round((100 * late_revenue / nullif(total_revenue, 0))::DECIMAL(38, 10), 2)::DOUBLE AS late_revenue_pct,
    round((100 * total_orders / sum(total_orders) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS volume_share_pct,
    round((100 * late_orders / nullif(sum(late_orders) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE AS late_share_pct
FROM deliveries
GROUP BY 1

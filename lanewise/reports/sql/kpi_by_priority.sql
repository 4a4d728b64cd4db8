SELECT priority_level, (list_position(['Standard', 'High', 'Critical'], priority_level) - 1)::INT AS priority_order,
    count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
    count(*) FILTER (is_late = 1) AS late_orders, avg(shipping_cost) AS avg_shipping,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((100 * total_orders / sum(total_orders) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM deliveries
GROUP BY 1

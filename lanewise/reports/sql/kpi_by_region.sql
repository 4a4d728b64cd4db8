SELECT region, country, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
    count(*) FILTER (is_late = 1) AS late_orders,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE AS revenue_share_pct
FROM deliveries
WHERE region IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2

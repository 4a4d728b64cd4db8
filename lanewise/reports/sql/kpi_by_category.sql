SELECT main_category, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
    count(*) FILTER (is_late = 1) AS late_orders, avg(shipping_cost) AS avg_shipping,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    avg(100 * avg(is_late)) OVER () AS mean_late_rate_pct
FROM analytics
WHERE main_category IS NOT NULL
GROUP BY 1

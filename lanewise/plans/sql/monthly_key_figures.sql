SELECT order_year_month, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days
FROM deliveries
GROUP BY 1

SELECT region, count(*) AS total_orders,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    sum(order_value)::DOUBLE AS total_revenue,
    if(late_rate_pct <= 15, 'good', if(late_rate_pct <= 20, 'warn', 'bad')) AS band
FROM deliveries
GROUP BY 1

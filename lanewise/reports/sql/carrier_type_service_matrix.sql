SELECT carrier_type, service_level, count(*) AS total_orders,
    round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct
FROM deliveries JOIN dim_carrier USING (carrier_id)
GROUP BY ALL

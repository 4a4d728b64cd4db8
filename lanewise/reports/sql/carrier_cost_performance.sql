WITH k AS (
    SELECT carrier_name, carrier_type, avg(shipping_cost) AS cost, avg(lead_time_days) AS days, 100 * avg(is_late) AS rate,
        round((100 - rate)::DECIMAL(38, 10), 2)::DOUBLE AS on_time
    FROM deliveries JOIN dim_carrier USING (carrier_id)
    GROUP BY 1, 2
)
SELECT carrier_name, carrier_type,
    round(cost::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
    round(days::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
    round(rate::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((cost / nullif(on_time, 0))::DECIMAL(38, 10), 4)::DOUBLE AS cost_per_pct_on_time
FROM k

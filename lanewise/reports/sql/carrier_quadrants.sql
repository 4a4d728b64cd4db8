WITH k AS (
    SELECT carrier_id, carrier_name, carrier_type, count(*) AS total_orders, avg(shipping_cost) AS avg_shipping_cost,
        round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct
    FROM deliveries JOIN dim_carrier USING (carrier_id)
    GROUP BY ALL
)
SELECT *,
    avg_shipping_cost > median(avg_shipping_cost) OVER () + 1e-9 AS cost_above_median,
    late_rate_pct > median(late_rate_pct) OVER () + 1e-9 AS late_above_median,
    avg_shipping_cost > avg(avg_shipping_cost) OVER () + 1e-9 AS cost_above_mean,
    late_rate_pct > avg(late_rate_pct) OVER () + 1e-9 AS late_above_mean,
    if(late_rate_pct >= 22, 'bad', if(late_rate_pct >= 15, 'warn', 'good')) AS band
FROM k

WITH by_carrier AS (
    SELECT carrier_id, carrier_name, round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS rate
    FROM deliveries JOIN dim_carrier USING (carrier_id) GROUP BY ALL
), by_region AS (
    SELECT region, round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS rate
    FROM deliveries WHERE region IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS total_orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue, coalesce(sum(shipping_cost), 0)::DOUBLE AS total_shipping_cost,
    avg(order_value) AS avg_order_value, avg(lead_time_days) AS avg_lead_time_days,
    100 * avg(1 - is_late) AS on_time_rate_pct, 100 * avg(is_late) AS late_rate_pct,
    avg(delay_days) FILTER (is_late = 1) AS avg_delay_when_late,
    100 * avg(shipping_cost / nullif(order_value, 0)) AS shipping_ratio_pct,
    coalesce(sum(order_value * is_late), 0)::DOUBLE AS revenue_at_risk,
    100 * revenue_at_risk / nullif(total_revenue, 0) AS revenue_at_risk_pct,
    (SELECT first(carrier_name ORDER BY rate, carrier_id) FROM by_carrier) AS best_carrier,
    (SELECT first(carrier_name ORDER BY rate DESC, carrier_id) FROM by_carrier) AS worst_carrier,
    (SELECT first(region ORDER BY rate DESC, region) FROM by_region) AS worst_region
FROM deliveries

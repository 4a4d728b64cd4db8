WITH rates AS (SELECT carrier_id, round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS rate FROM fact GROUP BY 1)
SELECT count(*) AS total_orders,
    coalesce(sum(order_value), 0)::DOUBLE AS total_revenue,
    round(coalesce(sum(shipping_cost), 0), 2)::DOUBLE AS total_shipping_cost,
    round(avg(order_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time_days,
    round((100 * avg(is_on_time))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_delivery_rate_pct,
    count(*) FILTER (is_late = 1) AS late_orders_count,
    round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_orders_pct,
    coalesce(round((avg(delay_days) FILTER (is_late = 1))::DECIMAL(38, 10), 2)::DOUBLE, 0) AS avg_delay_when_late_days,
    (SELECT first(carrier_id ORDER BY rate, carrier_id) FROM rates) AS best_carrier_id,
    (SELECT first(carrier_id ORDER BY rate DESC, carrier_id) FROM rates) AS worst_carrier_id,
    1 + count(DISTINCT carrier_id) + count(DISTINCT warehouse_id) + count(DISTINCT order_year_month)
        + count(DISTINCT (region, country)) FILTER (region IS NOT NULL AND country IS NOT NULL)
        + count(DISTINCT priority_level) + count(DISTINCT main_category) AS exported_rows
FROM analytics

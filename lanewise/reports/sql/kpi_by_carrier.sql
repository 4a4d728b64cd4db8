WITH k AS (
    SELECT carrier_id, count(*) AS total_orders, sum(order_value)::DOUBLE AS total_revenue,
        round(sum(shipping_cost), 2)::DOUBLE AS total_shipping_cost,
        round(avg(shipping_cost)::DECIMAL(38, 10), 2)::DOUBLE AS avg_shipping_cost,
        round(avg(lead_time_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_lead_time,
        round(avg(delay_days)::DECIMAL(38, 10), 2)::DOUBLE AS avg_delay,
        count(*) FILTER (is_late = 1) AS late_orders, coalesce(sum(total_items), 0)::BIGINT AS total_items,
        round((100 * avg(is_late))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct
    FROM fact GROUP BY 1
)
SELECT k.*,
    round((100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE AS revenue_share_pct,
    (rank() OVER (ORDER BY total_orders DESC) + (count(*) OVER (PARTITION BY total_orders) - 1) // 2)::INT
        AS rank_by_volume,
    (rank() OVER (ORDER BY late_rate_pct) + (count(*) OVER (PARTITION BY late_rate_pct) - 1) // 2)::INT
        AS rank_by_laterate,
    carrier_name, carrier_type, service_level
FROM k LEFT JOIN dim_carrier USING (carrier_id)
